"""Language-model scores from a probabilistic suffix tree over words.

A text is a sequence of words and an end. A state of the tree is a run of up to ``DEPTH``
words just read. A context keeps each next word that follows it at least ``LEAST_PAIR``
times, and is a state if its next-word distribution diverges from that of the longest
shorter state by ``LEAST_GAIN``. Each distribution gives a part of its mass to that of the
shorter state, and each word is scored by the longest state that fits. Words that training
texts lack share the mass that words seen once have there.

The thresholds are plain counts, so the tree grows with the training texts. It is held as
tables of word runs, each known by a 64-bit hash. The log probability of a text is a sum over
its runs of 1 to ``DEPTH`` + 1 words: a run adds what its last word gains after the words
before it, and what is given to shorter states after it. One join thus scores all texts.

Most runs occur once and tell nothing. Runs are counted length by length, and only those whose two parts of one
word less occur again go on. A bit filter of fixed size knows these parts; once it fills up, more runs go on than
need to, but no result changes. Likewise, the values of the most frequent runs go to the tasks that read the texts,
as many as fit a fixed size. These tasks list the rarer runs, which are then looked up. Texts are scored in slices,
so the lists of only one slice take disk at a time.

A text has more runs than words, and a row for each would cost more than counting it. So runs are dealt by their hash
into parts, whose number grows with the training texts, and a row of a table holds many runs of one part, packed as binary
numbers. What is to be known of a run's own parts of one word less is found by dealing the runs by those.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostersync.llm.disk import Scratch
from rostersync.session import shuffles_removed

DEPTH = 3
# A next word is kept with a context if it follows it at least so often.
LEAST_PAIR = 2
# Least divergence of a state from the shorter one, in nats over all its occurrences.
LEAST_GAIN = 2.0
# Taken off each count of a next word and given to the shorter state.
DISCOUNT = 0.6
# Bytes of text read at once; and of those, letters whose words are hashed at once, few enough for a processor's cache.
BLOCK, LETTERS_AT_ONCE = 1 << 21, 1 << 18
# Bits of a filter of runs, in words of 64; and runs whose values each task gets. 16 MB and 24 MB.
FILTER_WORDS, FREQUENT = 1 << 64 - 37 - 6, 1 << 20
# Texts are scored in so many slices, one after another, to need less disk at once.
SLICES = 4
# Runs are dealt into one part for so many bytes of training texts, so that a task can hold a part whatever the number of texts.
PART_BYTES = 6 << 20
# Numbers that tables of runs hold, packed.
KINDS = {"run": np.int64, "before": np.int64, "shorter": np.int64, "n": np.int64, "times": np.int64, "text": np.int32,
         "chance": np.float64, "value": np.float32, **dict.fromkeys(("n_known", "base", "gain"), np.float64)}

# Sums over runs of a text: how many are known words, log10 of their counts and one, and what all runs add to the score.
SUMS = ("n_known", "base", "gain")
TEXT = pa.struct([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), *[(c, pa.float64()) for c in SUMS]])
# A row for each block of texts and part: rare runs and the places of their texts in the block. One row of a block has its texts.
FOUND = "block bigint, part int, run binary, text binary, texts array<struct<doc_id: bigint, held_out: boolean, n_tokens: bigint, " \
        "n_known: double, base: double, gain: double>>"

END_HASH = np.int64(-1)  # the end of a text, among the words; also what stands before its first word


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ x >> np.uint64(32)


# A number for each byte, the same for A-Z and a-z, and 0 for white space.
LETTERS = _mixed(np.frombuffer(bytes(range(1, 256)).lower().rjust(256, b"\0"), np.uint8).astype(np.uint64) + np.uint64(1 << 40))
LETTERS[[32, *range(9, 14)]] = 0
BASE = 0x9E3779B97F4A7C15


@cache
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _word_hashes(data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of the texts in ``data`` begins, and its hash. ``begins`` has the first place of each text."""
    fresh = np.zeros(len(data) + 1, bool)
    fresh[begins] = True
    places, hashes, low = [], [], 0
    while low < len(data):
        high = min(low + LETTERS_AT_ONCE, len(data))
        while high < len(data) and LETTERS[data[high]] and not fresh[high]:  # not within a word
            high += 1
        letters = LETTERS[data[low:high]]
        solid = letters != 0
        first = solid.copy()
        first[1:] &= ~solid[:-1] | fresh[low + 1:high]
        at = np.flatnonzero(first)
        if len(at):
            size = 1 << int(high - low - 1).bit_length()
            # Each letter counts by its place in the word: the power at its place less that of the word's first.
            sums = np.add.reduceat(letters * _powers(BASE, size)[:high - low], at) * _powers(pow(BASE, -1, 1 << 64), size)[at]
            places.append(at + low)
            hashes.append(_mixed(sums).view(np.int64))
        low = high
    return (np.concatenate(places), np.concatenate(hashes)) if places else (np.zeros(0, np.int64), np.zeros(0, np.int64))


def _joined(before: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Hashes of runs, from those without their last word and those without their first."""
    x = (before.view(np.uint64) ^ before.view(np.uint64) >> np.uint64(32)) * np.uint64(BASE) + shorter.view(np.uint64)
    return _mixed(x).view(np.int64)


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, pa.RecordBatch]]:
    """Word hashes of the texts in column ``text``, an end before the first and after each; tokens of each text; its rows."""
    for batch in batches:
        column = pc.fill_null(batch.column("text"), b"").cast(pa.large_binary())
        ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
        low = 0
        while low < len(column):
            high = max(low + 1, int(np.searchsorted(ends, ends[low] + BLOCK, "right")) - 1)
            data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[ends[low]:ends[high]]
            begins = ends[low:high] - ends[low]
            places, hashes = _word_hashes(data, begins)
            text = np.searchsorted(begins, places, "right") - 1
            sizes = np.bincount(text, minlength=high - low) + 1
            words = np.full(1 + sizes.sum(), END_HASH)
            words[1 + np.arange(len(text)) + text] = hashes
            yield words, sizes, batch.slice(low, high - low)
            low = high


def _runs(words: np.ndarray, longest: int = DEPTH + 1) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each length up to ``longest``: the places where a run of one text ends, its hash, and those without its last and first word."""
    place = np.arange(len(words))
    last_end = np.maximum.accumulate(np.where(words == END_HASH, place, 0))
    run = words
    yield 1, place[1:], run[1:], run[1:], run[1:]
    for length in range(2, longest + 1):
        longer = np.zeros_like(words)
        longer[1:] = _joined(run[:-1], run[1:])
        at = place[length - 1:]
        # An end may only stand first or last.
        at = at[(last_end[at - 1] <= at - length + 1)]
        yield length, at, longer[at], run[at - 1], run[at]
        run = longer


def _places(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word and bit of runs in a filter, in the order of parts."""
    bits = runs.view(np.uint64) >> np.uint64(37)
    return (bits >> np.uint64(6)).astype(np.int64), np.uint64(1) << (bits & np.uint64(63))


def _among(runs: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Where the filter ``known`` may have the runs; never false for one that it has."""
    word, bit = _places(runs)
    return known[word] & bit != 0


def _firsts(ordered: np.ndarray) -> np.ndarray:
    """Where each distinct value of a sorted array begins."""
    return np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]][:len(ordered)])


def _over(first: np.ndarray, values: np.ndarray, reduce_by: np.ufunc = np.add) -> np.ndarray:
    """Sums, or the like, of the values from each ``first`` place to the next."""
    return reduce_by.reduceat(values, first) if len(first) else values[:0]


def _packed(name: str, values: np.ndarray, edges: np.ndarray) -> pa.Array:
    """One binary value for the numbers between each two ``edges``."""
    values = np.ascontiguousarray(values, KINDS[name])
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer((edges * values.itemsize).astype(np.int32)), pa.py_buffer(values)])


def _unpacked(table: pa.Table, *names: str) -> list[np.ndarray]:
    """All numbers of packed columns."""
    return [np.concatenate([np.zeros(0, KINDS[c]), *[np.frombuffer(x.as_buffer(), KINDS[c]) for x in table[c] if x.is_valid]]) for c in names]


def _part(run: np.ndarray, parts: int) -> np.ndarray:
    return ((run.view(np.uint64) >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def _dealt(by: np.ndarray, parts: int, **columns: np.ndarray) -> pa.Table:
    """A row for each part that has some of the runs ``by``, with what ``columns`` say of them."""
    part = _part(by, parts)
    order, sizes = np.argsort(part), np.bincount(part, minlength=parts)
    some = np.flatnonzero(sizes)
    edges = np.r_[0, np.cumsum(sizes[some])]
    return pa.table({"part": some.astype(np.int32), **{c: _packed(c, x[order], edges) for c, x in columns.items()}})


def _schema(*names: str) -> str:
    return ", ".join(["part int", *[f"{c} binary" for c in names]])


def _by_run(table: pa.Table, *names: str) -> list[np.ndarray]:
    """Packed columns in the order of column ``run``, which comes first."""
    columns = _unpacked(table, "run", *names)
    order = np.argsort(columns[0])
    return [x[order] for x in columns]


def _found(runs: np.ndarray, run: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``run`` are among the sorted ``runs``, and where there."""
    order, place = np.argsort(run), np.zeros(len(run), np.int64)
    place[order] = np.searchsorted(runs, run[order])  # several times faster in order
    hit = np.flatnonzero(runs[np.minimum(place, len(runs) - 1)] == run) if len(runs) else np.zeros(0, np.int64)
    return hit, place[hit]


def filter_of(runs: DataFrame, least: int = 1) -> np.ndarray:
    """The filter of all runs that occur ``least`` times; its size doesn't depend on their number."""
    def piece(part: pa.Table) -> pa.Table:
        run, times = _unpacked(part, "run", "times")
        word, bit = _places(np.sort(run[times >= least].view(np.uint64)))
        first = _firsts(word)
        low, high = (word[0], word[-1] + 1) if len(word) else (0, 0)
        bits = np.zeros(high - low, np.uint64)
        bits[word[first] - low] = _over(first, bit, np.bitwise_or)
        return pa.table({"low": [int(low)], "bits": [bits.tobytes()]})

    out = np.zeros(FILTER_WORDS, np.uint64)
    # Each part has its own stretch of the filter.
    for row in runs.select("part", "run", "times").groupBy("part").applyInArrow(piece, "low bigint, bits binary").toArrow().to_pylist():
        bits = np.frombuffer(row["bits"], np.uint64)
        out[row["low"]:row["low"] + len(bits)] |= bits
    return out


def _count(length: int, repeated: Broadcast | None, parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts runs of one length whose parts may be among the ``repeated`` ones, in each block of text."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, _, _ in _tokens(batches):
            *_, (_, _, run, before, shorter) = _runs(words, length)
            if repeated is not None:
                keep = np.flatnonzero(_among(before, repeated.value) & _among(shorter, repeated.value))
                run, before, shorter = run[keep], before[keep], shorter[keep]
            order = np.argsort(run)
            first = _firsts(run[order])
            at = order[first]
            yield from _dealt(run[at], parts, before=before[at], shorter=shorter[at], n=np.diff(np.r_[first, len(run)])).to_batches()
    return count


def word_counts(texts: DataFrame, parts: int) -> DataFrame:
    """All words by part, with how many tokens, words, and words seen once these are."""
    def add_up(part: pa.Table) -> pa.Table:
        run, n = _unpacked(part, "before", "n")
        order = np.argsort(run)
        first = _firsts(run[order])
        times = _over(first, n[order])
        return pa.table([part["part"][:1], *[_packed(c, x, np.array([0, len(x)])) for c, x in (("run", run[order][first]), ("times", times))],
                         [int(times.sum())], [len(times)], [int((times == 1).sum())]], ["part", "run", "times", "tokens", "words", "once"])

    return (texts.mapInArrow(_count(1, None, parts), _schema("before", "shorter", "n")).select("part", "before", "n")
            .groupBy("part").applyInArrow(add_up, _schema("run", "times") + ", tokens bigint, words bigint, once bigint"))


def frequent_runs(texts: DataFrame, length: int, repeated: Broadcast, parts: int) -> DataFrame:
    """The runs of two words or more that occur ``LEAST_PAIR`` times, as ``(before, shorter, n)`` by the part of ``shorter``.

    ``before`` is the run without its last word, ``shorter`` the one without its first.
    """
    def add_up(part: pa.Table) -> pa.Table:
        before, shorter, n = _unpacked(part, "before", "shorter", "n")
        run = _joined(before, shorter)
        order = np.argsort(run)
        first = _firsts(run[order])
        total = _over(first, n[order])
        often = total >= LEAST_PAIR
        at = order[first[often]]
        return _dealt(shorter[at], parts, before=before[at], shorter=shorter[at], n=total[often])

    columns = _schema("before", "shorter", "n")
    return texts.mapInArrow(_count(length, repeated, parts), columns).groupBy("part").applyInArrow(add_up, columns)


def values_of(runs: DataFrame) -> DataFrame:
    """What each run adds to a text, once each, by part and by ``scale``, the size of its count. ``size`` is their number."""
    def add_up(part: pa.Table) -> pa.Table:
        run, times, gain = _unpacked(part, "run", "times", "gain")
        n = times * np.repeat(part["word"].to_numpy(), pc.binary_length(part["run"]).to_numpy() // 8)
        order = np.flatnonzero(~np.isnan(gain))
        order = order[np.argsort(run[order])]
        first = _firsts(run[order])
        run, times = run[order][first], _over(first, times[order], np.maximum)
        value, n = _over(first, gain[order]), _over(first, n[order])
        scale = np.floor(np.log2(times) * 16).astype(np.int32)
        order = np.argsort(scale, kind="stable")
        first = _firsts(scale[order])
        edges = np.r_[first, len(order)] if len(first) else np.zeros(1, int)
        return pa.table({"part": np.full(len(first), part["part"][0].as_py(), np.int32), "scale": scale[order][first], "size": np.diff(edges),
                         **{c: _packed(c, x[order], edges) for c, x in (("run", run), ("times", times), ("value", value), ("n", n))}})

    return runs.select("part", "run", "times", "gain", "word").groupBy("part").applyInArrow(
        add_up, "part int, scale int, size bigint, run binary, times binary, value binary, n binary")


def frequent_and_rare(values: DataFrame) -> tuple[pa.Table, DataFrame]:
    """``values`` in two by column ``scale``: those of the most frequent runs, at most ``FREQUENT``, and all others."""
    sizes = sorted(values.groupBy("scale").agg(F.sum("size").alias("n")).collect(), reverse=True)  # at most 1024 rows
    least, total = 1 << 11, 0
    for size in sizes:
        total += size.n
        if total > FREQUENT:
            break
        least = size.scale
    return values.where(F.col("scale") >= least).select("run", "value", "n").toArrow(), values.where(F.col("scale") < least)


def _look_up(frequent: Broadcast, rare: Broadcast, parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows as in ``FOUND``. Its texts have what their frequent runs add up to."""
    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, values, counts = frequent.value
        gains = (counts > 0).astype(float), np.log10(counts + 1), values
        known = np.zeros(FILTER_WORDS, np.uint64)
        np.bitwise_or.at(known, *_places(runs))
        for words, sizes, rows in _tokens(batches):
            of = np.r_[0, np.repeat(np.arange(len(sizes)), sizes)]
            sums, others = np.zeros((3, len(sizes))), []
            for _, at, run, _, _ in _runs(words):
                maybe = np.flatnonzero(_among(run, known))
                hit, place = _found(runs, run[maybe])
                text = of[at[maybe[hit]]]
                for total, gain in zip(sums, gains):
                    total += np.bincount(text, gain[place], len(sizes))
                other = np.flatnonzero(_among(run, rare.value))
                others.append((run[other], of[at[other]]))
            run, text = map(np.concatenate, zip(*others))
            part = _part(run, parts)
            order = np.argsort(part * len(sizes) + text)  # so that each text's runs of a part are together
            edges = np.r_[0, np.cumsum(np.bincount(part, minlength=parts))]
            texts = pa.StructArray.from_arrays([rows.column("doc_id"), rows.column("held_out"), pa.array(sizes), *map(pa.array, sums)], fields=list(TEXT))
            block = rows.column("row")[0].as_py()
            holder = block % parts  # another part for each block
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(parts, block)), pa.array(np.arange(parts, dtype=np.int32)), _packed("run", run[order], edges),
                 _packed("text", text[order], edges),
                 pa.concat_arrays([pa.nulls(holder, pa.list_(TEXT)), pa.ListArray.from_arrays([0, len(texts)], texts), pa.nulls(parts - holder - 1, pa.list_(TEXT))])],
                ["block", "part", "run", "text", "texts"])
    return look_up


def _answer(found: pa.Table, values: pa.Table) -> pa.Table:
    """What the runs of one part add to each text that has some; a row for each of ``found``."""
    runs, value, counts = _by_run(values, "value", "n")
    run, text = _unpacked(found, "run", "text")
    ends = np.cumsum(pc.binary_length(found["run"]).to_numpy() // 8)
    hit, place = _found(runs, run)
    block, text = np.searchsorted(ends, hit, "right"), text[hit].astype(np.int64)
    first = _firsts(block << 32 | text)
    edges = np.searchsorted(block[first], np.arange(len(found) + 1))
    gains = (counts[place] > 0).astype(float), np.log10(counts[place] + 1), value[place].astype(float)
    return pa.table([found["block"], found["texts"], _packed("text", text[first], edges),
                     *[_packed(c, _over(first, x), edges) for c, x in zip(SUMS, gains)]], ["block", "texts", "text", *SUMS])


def _whole(answers: pa.Table) -> pa.Table:
    """The texts of a block, with the sums over all parts."""
    texts = pa.Table.from_struct_array(pc.list_flatten(answers["texts"]))
    text, *parts = _unpacked(answers, "text", *SUMS)
    sums = [texts[c].to_numpy() + np.bincount(text, part, len(texts)) for c, part in zip(SUMS, parts)]
    return pa.table([*[texts[c] for c in ("doc_id", "held_out", "n_tokens")], sums[0].round().astype(int), *sums[1:]], ["doc_id", "held_out", "n_tokens", *SUMS])


def score_slice(texts: DataFrame, frequent: Broadcast, known: Broadcast, rare: DataFrame, parts: int) -> DataFrame:
    """What all runs of each text add up to, one row for each of ``texts``. ``known`` is the filter of the ``rare`` runs, packed by part."""
    found = texts.mapInArrow(_look_up(frequent, known, parts), FOUND)
    answers = found.groupBy("part").cogroup(rare.groupBy("part")).applyInArrow(
        _answer, FOUND.replace("part int, run binary, ", "") + "".join(f", {c} binary" for c in SUMS))
    return answers.groupBy("block").applyInArrow(
        _whole, "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base double, gain double")


def grow(scratch: Scratch, length: int, training: DataFrame, known: DataFrame, parts: int) -> DataFrame:
    """The runs of ``length`` words by part: how many ``times`` each occurs, its last word's ``chance`` after the others, its ``gain``.

    ``training`` has the texts, ``known`` the same table for runs of one word less. The gain is what a run adds to the
    log10 probability of a text, if its words but the last are a state. These states are rows without ``chance``, with what they add.
    """
    def with_lower(pairs: pa.Table, known: pa.Table) -> pa.Table:
        before, shorter, n = _unpacked(pairs, "before", "shorter", "n")
        runs, chance = _by_run(known, "chance")
        hit, place = _found(runs, shorter)  # a run is no more frequent than its parts, so both are known
        return _dealt(before[hit], parts, before=before[hit], shorter=shorter[hit], n=n[hit], chance=chance[place])

    def states(pairs: pa.Table, known: pa.Table) -> pa.Table:
        before, shorter, n, lower = _unpacked(pairs, "before", "shorter", "n", "chance")
        order = np.argsort(before)
        before, shorter, n, lower = before[order], shorter[order], n[order], lower[order]
        first = _firsts(before)
        context, words, kept = before[first], np.diff(np.r_[first, len(before)])[:len(first)], _over(first, n)
        runs, times = _by_run(known, "times")
        total = times[_found(runs, context)[1]]
        rest = 1 - (kept - DISCOUNT * words) / total
        of = np.repeat(np.arange(len(first)), words)
        own = (n - DISCOUNT) / total[of] + rest[of] * lower
        state = _over(first, n * np.log(own / lower)) + (total - kept) * np.log(rest) >= LEAST_GAIN
        run = _joined(before, shorter)
        return pa.concat_tables([
            _dealt(run, parts, run=run, times=n, chance=np.where(state[of], own, lower).astype(np.float32),
                   gain=np.where(state[of], np.log10(own / rest[of] / lower), np.nan).astype(np.float32)),
            _dealt(context[state], parts, run=context[state], times=total[state], gain=np.log10(rest[state]))], promote_options="default").select(
                ["part", "run", "times", "chance", "gain"])

    repeated = training.sparkSession.sparkContext.broadcast(filter_of(known, LEAST_PAIR))
    counts = scratch.keep(f"counts-{length}", frequent_runs(training, length, repeated, parts))
    repeated.destroy()  # each executor holds a copy on disk
    of_part = known.groupBy("part")
    pairs = counts.groupBy("part").cogroup(of_part).applyInArrow(with_lower, _schema("before", "shorter", "n", "chance"))
    runs = scratch.keep(f"runs-{length}", pairs.groupBy("part").cogroup(of_part).applyInArrow(states, _schema("run", "times", "chance", "gain")))
    scratch.remove(f"counts-{length}")
    return runs


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every row's whole text with a model of the rows where ``held_out`` isn't true.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and the end), ``n_known`` (those
    that training texts have), ``train_tokens``, ``base_score`` (log10 probability by word
    counts alone, one added to each) and ``score`` (by the suffix tree). Both take all
    words that training texts lack as one unknown word.

    A null text counts as empty: only its end is scored. Repeated rows are
    counted and scored each; other columns are ignored.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint").alias("doc_id"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("text").cast("binary").alias("text"))
    spark = docs.sparkSession
    scratch, share = Scratch(spark, "suffix-tree"), spark.sparkContext.broadcast
    training = rows.where("not held_out").select("text")
    with shuffles_removed(spark):
        parts = 1 + (training.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES
        counts = scratch.keep("counts-1", word_counts(training, parts))
        tokens, distinct, once = (x or 0 for x in counts.agg(F.sum("tokens"), F.sum("words"), F.sum("once")).first())
        unknown = (once + 1) / (tokens + 2)

        def with_chance(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in pa.Table.from_batches([batch]).to_batches(max_chunksize=1):
                    chance = _unpacked(pa.Table.from_batches([row]), "times")[0] * ((1 - unknown) / tokens)
                    edges = np.array([0, len(chance)])
                    yield pa.RecordBatch.from_arrays([*row.columns, _packed("chance", chance, edges), _packed("gain", np.log10(chance), edges)],
                                                     ["part", "run", "times", "chance", "gain"])

        runs = [counts.select("part", "run", "times").mapInArrow(with_chance, _schema("run", "times", "chance", "gain"))]
        for length in range(2, DEPTH + 2):
            runs.append(grow(scratch, length, training, runs[-1].where("chance is not null"), parts))
        values = scratch.keep("values", values_of(reduce(DataFrame.unionAll, [r.withColumn("word", F.lit(int(k == 0))) for k, r in enumerate(runs)])))
        scratch.remove("counts-1", *[f"runs-{n}" for n in range(2, DEPTH + 2)])
        frequent, rare = frequent_and_rare(values)
        tables = share(tuple(_by_run(frequent, "value", "n"))), share(filter_of(rare))
        # Equal rows share a slice, so a row is scored once even if ``docs`` comes in another order each time.
        of_slice = F.pmod(F.xxhash64("doc_id", "text"), F.lit(SLICES))
        each = reduce(DataFrame.unionAll, [scratch.keep(f"texts-{k}", score_slice(rows.where(of_slice == k), *tables, rare, parts)) for k in range(SLICES)])
        for table in tables:
            table.destroy()
        scratch.remove("values")
    return each.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("bigint").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * float(np.log10(tokens + distinct + 1))).alias("base_score"),
        (F.col("gain") + (F.col("n_tokens") - F.col("n_known")) * float(np.log10(unknown))).alias("score"))
