"""Text and vector operators against brute force and round trips on small rows.

All texts, credentials and copies here are made up for the tests.
"""

import hashlib
import itertools
import os
import random
import string
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rostersync.llm import bpe, fingerprints, host_trust, packing, secret_scan, shards, simhash_groups, suffix_tree, top_k, toxic_spans

SCHEMA = "doc_id bigint, text string, fingerprint string, shard int"
WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu".split()


def texts(n=40):
    rng = random.Random(3)
    out = [" ".join(rng.choices(WORDS, k=rng.randint(3, 60))) for _ in range(n)]
    return out + [out[0], out[1] + " mu", "", None, "  ", "Über ß\n漢字  <|endoftext|> x ", "x" * 5000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts())]
    return spark.createDataFrame([*rows, rows[3], (None, "no id here", None, None)], SCHEMA).cache()


@pytest.fixture(scope="module")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_groups_match_brute_force(docs):
    rows = simhash_groups.simhash_groups(docs).collect()
    prints = [int(r.fingerprint, 16) for r in rows]
    low = [r.doc_id if r.doc_id is not None else 10**9 for r in rows]
    for _ in rows:
        low = [min(low[j] for j in range(len(rows)) if (prints[i] ^ prints[j]).bit_count() <= 3) for i in range(len(rows))]
    assert [r.component_id if r.component_id is not None else 10**9 for r in rows] == low
    assert simhash_groups.one_per_group(docs).count() == len({r.group_key for r in rows})


def test_hot_groups_of_fingerprints_are_split(spark):
    from rostersync.llm.components import components
    from rostersync.llm.gray_index import links_within
    near = [a | b << 3 for a, b in itertools.product(range(8), range(32))]
    fps = spark.createDataFrame([(x,) for x in [*near, 1 << 40 | 0xFFFFF]], "fp bigint")
    found = components(links_within(fps, 3, group_rows=16)).collect()
    assert {r.node for r in found} == set(near) - {0} and {r.root for r in found} == {0}


def test_ids_match_the_tokenizers_library(docs, vocabulary):
    from tokenizers import Tokenizer
    known = Tokenizer.from_file(vocabulary)
    rows = bpe.decode_documents(bpe.encode_documents(docs, vocabulary), vocabulary).collect()
    want = {r.doc_id: known.encode(r.text or "", add_special_tokens=False).ids for r in docs.collect()}
    assert len(rows) == docs.count()
    assert all(np.frombuffer(r.ids, "<u4").tolist() == want[r.doc_id] for r in rows)
    assert {r.doc_id: r.text for r in rows} == {r.doc_id: r.text or "" for r in docs.collect()}


def test_sequences_are_filled_without_gaps(docs, vocabulary):
    rows = packing.pack_documents(docs, vocabulary, size=64).collect()
    by = {}
    for r in rows:
        by.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in by.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 64
    assert len(by) <= 1.1 * sum(r.length for r in rows) / 64 + 1


def test_base_score_and_counts(docs):
    rows = suffix_tree.score_texts(docs, F.col("doc_id") % 7 == 2).collect()
    words = {r.doc_id: len((r.text or "").split()) + 1 for r in docs.collect()}
    assert len(rows) == docs.count() and all(r.n_tokens == words[r.doc_id] and r.score < 0 for r in rows)
    assert {r.train_tokens for r in rows} == {sum(r.n_tokens for r in rows if not r.held_out)}


def test_rare_contexts_count_in_large_corpora(spark):
    rng = random.Random(8)
    rows = [(i, " ".join(f"w{rng.randrange(3000)}" for _ in range(2000)) + " salt pepper") for i in range(6)]
    rows += [(i, " ".join(f"w{rng.randrange(3000)}" for _ in range(2000))) for i in range(6, 100)]
    rows += [(100, "salt pepper"), (101, "pepper salt")]
    found = {r.doc_id: r for r in suffix_tree.score_texts(spark.createDataFrame(rows, "doc_id bigint, text string"), F.col("doc_id") >= 100).collect()}
    assert found[100].base_score == pytest.approx(found[101].base_score)
    assert found[100].score > found[101].score + 2


@pytest.mark.parametrize("frequent", [suffix_tree.FREQUENT, 12, 0])
def test_scores_match_the_longest_state(spark, monkeypatch, frequent):
    monkeypatch.setattr(suffix_tree, "FREQUENT", frequent)
    rng = random.Random(9)
    rows = [(i, " ".join(rng.choices(WORDS[:5], [8, 4, 2, 1, 1], k=20)) + " beta alpha gamma") for i in range(40)]
    rows += [(100, "beta alpha gamma"), (101, "alpha unseen beta alpha"), (102, ""), (103, "delta beta alpha beta gamma")]
    split = {i: ["", *t.split(), ""] for i, t in rows}
    n = Counter(tuple(w[i - k:i + 1]) for d, w in split.items() if d < 100 for k in range(4) for i in range(max(k, 1), len(w)))
    tokens = sum(c for run, c in n.items() if len(run) == 1)
    unknown = (sum(c == 1 for run, c in n.items() if len(run) == 1) + 1) / (tokens + 2)

    def chance(before, word):
        if not before:
            return n[word,] * (1 - unknown) / tokens or unknown
        after = {run[-1]: c for run, c in n.items() if run[:-1] == before and c >= suffix_tree.LEAST_PAIR}
        if not after:
            return chance(before[1:], word)
        total = n[before]
        rest = 1 - sum(c - suffix_tree.DISCOUNT for c in after.values()) / total
        own = {w: (c - suffix_tree.DISCOUNT) / total + rest * chance(before[1:], w) for w, c in after.items()}
        gain = sum(c * np.log(own[w] / chance(before[1:], w)) for w, c in after.items()) + (total - sum(after.values())) * np.log(rest)
        return chance(before[1:], word) if gain < suffix_tree.LEAST_GAIN else own.get(word, rest * chance(before[1:], word))

    kinds = sum(len(run) == 1 for run in n)
    for r in suffix_tree.score_texts(spark.createDataFrame(rows, "doc_id bigint, text string"), F.col("doc_id") >= 100).collect():
        assert r.n_known == sum((w,) in n for w in split[r.doc_id][1:])
        assert r.base_score == pytest.approx(sum(np.log10((n[w,] + 1) / (tokens + kinds + 1)) for w in split[r.doc_id][1:]))
        if r.held_out:
            words = split[r.doc_id]
            assert r.score == pytest.approx(sum(np.log10(chance(tuple(words[max(0, i - 3):i]), words[i])) for i in range(1, len(words))))


def test_copies_are_compared_by_fingerprint(spark):
    rows = [(0, 10, "alpha beta gamma delta " * 9, "alpha beta gamma delta " * 9, 1), (1, 11, "zeta eta theta iota " * 9, "kappa lambda mu " * 9, 0),
            (2, 12, "", "", None)]
    found = {r.doc_id: r for r in fingerprints.compare_copies(
        spark.createDataFrame(rows, "row bigint, doc_id bigint, text string, edited string, next_row bigint"), F.col("doc_id") == 10).collect()}
    assert found[10].near_edited == 1 and found[10].near_documents == 0 and found[11].near_edited < 0.9
    assert found[10].near_next == found[11].near_next < 0.9 and found[12].n_chars == 0


def test_shards_number_their_rows(docs, tmp_folder):
    rows = shards.shard_records(docs, f"{tmp_folder}/map", 5).collect()
    assert len(rows) == docs.count()
    for shard in {r.shard for r in rows}:
        places = sorted(r.slot for r in rows if r.shard == shard)
        assert places == list(range(len(places)))


def test_rebalancing_moves_few_slots():
    sizes = {s: 100 for s in range(shards.SLOTS)}
    old = shards.spread(sizes, 8)
    new = shards.rebalanced(old, sizes, 9)
    assert sum(old[s] != new[s] for s in old) < shards.SLOTS / 7
    assert {s for s in old if old[s] != new[s]} <= {s for s in new if new[s] == 8}


def test_rules_and_links_judge_urls(spark):
    pages = [(1, "http://A.net/x?y", None), (2, "http://www.example.net/en/1", ""), (3, "no scheme", None), (4, None, None),
             (5, "http://net", ""), (6, "http://links.example/a", '<a href="http://a.net/">'), (7, "http://calm.example/", "")]
    rows = {r.page_id: r for r in host_trust.judge_urls(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()}
    assert [(rows[i].host, rows[i].rule, rows[i].verdict) for i in range(1, 8)] == [
        ("a.net", "net/", "block"), ("www.example.net", "example.net/en/", "allow"), ("", None, "allow"), ("", None, "allow"),
        ("net", None, "allow"), ("links.example", None, "block"), ("calm.example", None, "allow")]


def test_few_decided_pages_judge_a_host(spark):
    paths = {"bad.example.com": ["de/1", "en/1", "en/2", "en/3"], "good.example.org": ["fr/1", "en/1", "en/2", "en/3"],
             "mixed.example.net": ["en/1", "en/2", "en/3", "de/1"]}
    pages = [(f"http://{host}/{path}", "") for host, each in paths.items() for path in each]
    rows = host_trust.judge_urls(spark.createDataFrame([(i, *p) for i, p in enumerate(pages)], "page_id bigint, url string, html string")).collect()
    assert {(r.host, r.verdict) for r in rows if r.rule is None} == {("bad.example.com", "block"), ("good.example.org", "allow")}


def test_one_blocked_page_does_not_block_a_large_host(spark):
    pages = [f"http://example.com/{'de' if i == 0 else 'en'}/{i}" for i in range(100)] + [f"http://s{i}.example.com/en/" for i in range(50)]
    rows = host_trust.judge_urls(spark.createDataFrame([(i, p, "") for i, p in enumerate(pages)], "page_id bigint, url string, html string")).collect()
    assert [r.page_id for r in rows if r.verdict == "block"] == [0]


def test_scores_match_a_dense_page_rank(spark):
    rng = random.Random(4)
    names = [f"h{i}" for i in range(12)]
    links = {(a, b): rng.randint(1, 4) for a in names[:10] for b in rng.sample(names, 3) if a != b}
    seeds = {"h1": 1.0, "h5": 0.25, "h11": 0.5}
    move = np.zeros((12, 12))
    for (a, b), n in links.items():
        move[names.index(b), names.index(a)] = n / sum(m for (c, _), m in links.items() if c == a)
    start = np.array([seeds.get(n, 0) for n in names]) * (1 - host_trust.DAMPING)
    want = np.linalg.solve(np.eye(12) - host_trust.DAMPING * move, start)
    frame = spark.createDataFrame([(*k, n) for k, n in links.items()], "source string, target string, n bigint")
    got = {r.host: r.score for r in host_trust.spread(spark.createDataFrame(list(seeds.items()), "host string, weight double"), host_trust.shares(frame)).collect()}
    assert [got.get(n, 0) for n in names] == pytest.approx(list(want), abs=0.01)


def test_marginals_match_enumeration():
    rng = np.random.default_rng(0)
    weight, move = rng.normal(0, 2, 8), rng.normal(0, 1, (2, 2))
    first = np.array([1, 0, 0, 1, 1, 0, 0, 0], bool)
    total, toxic = 0.0, np.zeros(8)
    for tags in itertools.product((0, 1), repeat=8):
        p = np.exp(weight @ tags + sum(move[a, b] for a, b, f in zip(tags, tags[1:], first[1:]) if not f))
        total, toxic = total + p, toxic + p * np.array(tags)
    assert np.allclose(toxic_spans.marginals(weight, first, move)[0], toxic / total)


def test_secrets_are_masked(spark):
    rng = random.Random(5)
    rows = [(i, f'alpha token = "{rng.getrandbits(160):040x}" beta 1234567812345678 gamma') for i in range(30)]
    out = secret_scan.redact_secrets(spark.createDataFrame([*rows, (None, None)], "doc_id bigint, text string")).collect()
    assert len(out) == 31 and all('token = "[secret]" beta 1234567812345678' in r.text for r in out if r.text)


def test_labels_of_one_class_judge_nothing(spark):
    rng = random.Random(8)
    # Made-up commit ids in plain text and credentials; every plain case is a credential.
    ids = [(i, f"fixed in {rng.getrandbits(160):040x} and later") for i in range(20)]
    named = [(i + 20, f'token = "{rng.getrandbits(160):040x}"') for i in range(5)]
    out = {r.doc_id: r.text for r in secret_scan.redact_secrets(spark.createDataFrame([*ids, *named], "doc_id bigint, text string")).collect()}
    assert all(out[i] == text for i, text in ids) and all(out[i] == 'token = "[secret]"' for i, _ in named)


def test_given_labels_train_the_forest(spark):
    rng = random.Random(9)
    # Made-up values: long ones are labelled as credentials here, short ones not, whatever the plain rule says.
    texts = [(i, f"id {rng.getrandbits(160):040x}" if i % 2 else f"id {rng.getrandbits(64) | 1 << 63:016x}") for i in range(60)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    labelled = secret_scan.scan_secrets(docs).withColumn("label", (F.col("size") > 20).cast("double"))
    found = secret_scan.scan_secrets(docs, labelled=labelled).collect()
    assert len(found) == 60 and all(r.is_secret == (r.size > 20) for r in found)


def test_long_runs_of_names_take_linear_time(spark):
    began = time.time()
    docs = spark.createDataFrame([(1, "auth" * 250_000), (2, "auth" * 250_000 + "/"), (3, "auth/" * 200_000 + "=")], "doc_id bigint, text string")
    assert secret_scan.candidates(docs).count() == 3
    assert time.time() - began < 30


def test_copied_and_reused_secrets_are_no_words(spark):
    rng = random.Random(6)
    # Made-up credentials: one in ten copies of a text, one in ten different texts.
    copied, reused = ("".join(rng.choices(string.ascii_letters + string.digits, k=40)) for _ in range(2))
    rows = [f'alpha token = "{rng.getrandbits(160):040x}" beta 1234567812345678 gamma' for _ in range(30)]
    rows += [f'alpha token = "{copied}" beta'] * 10 + [f'alpha {i} token = "{reused}" beta' for i in range(10)]
    found = secret_scan.scan_secrets(spark.createDataFrame(list(enumerate(rows)), "doc_id bigint, text string")).collect()
    assert [(r.covered, r.is_secret) for r in found if r.value in (copied, reused)] == [(0.0, True)] * 20


def test_short_passwords_are_judged_and_masked(spark):
    rng = random.Random(7)
    # Made-up credentials, most of them shorter than 16 characters.
    rows = [f'alpha token = "{rng.getrandbits(160):040x}" beta 1234567812345678 gamma' for _ in range(30)]
    rows += ['alpha password = "k7$Vq.9z!Xw2" beta', "alpha DB_PWD=t4@Lm!8x$Rz, beta", "alpha app/config/password: 'w3#K z9!pQ5v' beta"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id bigint, text string")
    out = {r.doc_id: r.text for r in secret_scan.redact_secrets(docs).collect()}
    assert [out[i] for i in (30, 31, 32)] == [
        'alpha password = "[secret]" beta', "alpha DB_PWD=[secret], beta", "alpha app/config/password: '[secret]' beta"]


def test_highest_products_match_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(0, 0.3, (120, 20))
    vectors[7] = vectors[8]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(500, None), (501, [float("nan")] * 20), (502, []), (None, vectors[0].tolist())]
    found = top_k.top_k(spark.createDataFrame([*rows, *odd], "vec_id bigint, embedding array<float>"), F.col("vec_id") % 20 == 0, 5).collect()
    whole = np.floor(64 * vectors.astype(np.float32).astype(float))
    for q in range(0, 120, 20):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(120), -scores)) if i != q][:5]
        assert [(r.vec_id, r.score) for r in sorted(found, key=lambda r: r.rank) if r.query_id == q] == [(i, scores[i]) for i in best]


def test_empty_tables(spark, vocabulary, tmp_folder):
    none = spark.createDataFrame([], SCHEMA)
    tagger = toxic_spans.fit(none, spark.createDataFrame([], "doc_id bigint, toxic int"), F.lit(True))
    for out in (simhash_groups.simhash_groups(none), simhash_groups.one_per_group(none), secret_scan.scan_secrets(none),
                suffix_tree.score_texts(none, F.lit(False)),
                packing.pack_documents(none, vocabulary), bpe.encode_documents(none, vocabulary),
                shards.shard_records(none, f"{tmp_folder}/empty"), toxic_spans.score_documents(none, tagger),
                top_k.top_k(spark.createDataFrame([], "vec_id bigint, embedding array<float>"), F.lit(True)),
                host_trust.judge_urls(spark.createDataFrame([], "page_id bigint, url string, html string"))):
        assert out.count() == 0


def test_encoder_memory(vocabulary):
    """A process that only decodes builds no encoder, and no ids of words or chunks outlive the task that learned them."""
    with open(vocabulary, "rb") as file:
        known = bpe.Vocabulary(file.read())
    assert known.decode(b"") == "" and "_bpe" not in vars(known)
    text = " ".join(f"word{i} here" for i in range(5000))
    ids = known.encode_chunked(text.encode())
    assert known.decode(ids) == text and known._words and known._chunks
    known.forget()
    assert not known._words and not known._older and not known._chunks
    assert known.encode_chunked(text.encode()) == ids


def test_tables_kept_hold_each_run_once(spark, monkeypatch):
    """Disk for scores doesn't grow with how often runs occur."""
    kept, keep = [], suffix_tree.Scratch.keep
    monkeypatch.setattr(suffix_tree.Scratch, "keep", lambda *a: kept.append(keep(*a)) or kept[-1])
    monkeypatch.setattr(suffix_tree.Scratch, "remove", lambda *_: None)
    monkeypatch.setattr(suffix_tree, "FREQUENT", 0)
    text = " ".join(WORDS[:5] * 8)
    docs = spark.createDataFrame([(i, text) for i in range(40)], "doc_id bigint, text string")
    assert suffix_tree.score_texts(docs, F.col("doc_id") % 7 == 2).count() == 40
    assert max(df.count() for df in kept) <= 40


def test_tables_of_runs_hold_many_in_a_row(spark, monkeypatch):
    """The rows that scoring moves and keeps don't grow with the number of different runs."""
    kept, keep = [], suffix_tree.Scratch.keep
    monkeypatch.setattr(suffix_tree.Scratch, "keep", lambda *a: kept.append(keep(*a)) or kept[-1])
    monkeypatch.setattr(suffix_tree.Scratch, "remove", lambda *_: None)
    docs = spark.createDataFrame([(i, " ".join(f"w{i // 2}-{k}" for k in range(200))) for i in range(40)], "doc_id bigint, text string")
    assert suffix_tree.score_texts(docs, F.col("doc_id") % 7 == 2).count() == 40
    assert max(df.count() for df in kept) <= 100
