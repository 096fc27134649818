"""Text and vector operators for preparing training data from document tables.

Every operator takes DataFrames and returns DataFrames. The modules:

* ``simhash_groups``  near-duplicate documents by shingle fingerprints
* ``secret_scan``     credentials in texts, false alarms removed by a random forest
* ``suffix_tree``     language-model scores from a probabilistic suffix tree
* ``fingerprints``    weighted term fingerprints and radius search, SQL functions only
* ``packing``         documents packed into fixed-length token sequences
* ``shards``          byte-balanced shards over fixed virtual slots
* ``bpe``             byte-pair encoding and decoding with chunk reuse
* ``host_trust``      URL verdicts from rules and trust over host links
* ``toxic_spans``     toxic spans and document scores from a conditional random field
* ``top_k``           exact highest inner products per query vector

``jobs`` holds one ready-to-run job for each, ``(spark, folder) -> DataFrame``.
"""
