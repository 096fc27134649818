"""Toxic spans and document scores from a linear-chain conditional random field.

Every word is either plain or toxic. What a word is made of (itself, its beginnings and its
end) speaks for one or the other, and so does the state of the word before. The
forward-backward algorithm gives each word's probability of being toxic; a document's
score comes from their sum and their maximum, and runs of probable words are
its offending spans.

Labels are given by document. Words that toxic documents have far more often than others
are labelled toxic there, and every other word plain; the field is trained on these
tokens and then judges words that it has never seen by what they share with known ones.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled documents of each class that a model is fitted on, and the longest text among them in characters.
SAMPLE, LONGEST = 2_500, 20_000
# Steps of training, each on another part of the tokens, and the pull of weights towards zero.
STEPS, RIDGE = 120, 0.02
# Tokens judged or learnt from at once, and the length of the columns they are cut into.
TOKENS, COLUMN = 1 << 17, 64
# Words whose weight a task remembers.
KEPT_WORDS = 250_000

_NOISE = re.compile(rb"[^a-z0-9\x80-\xff]+")
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def features(word: bytes) -> list[bytes]:
    """The bare word, its beginnings and its end."""
    bare = _NOISE.sub(b"", word)
    return [b"=" + bare, *(b"^" + bare[:n] for n in range(3, 10) if n < len(bare)), b"$" + bare[-4:]]


def _pass(steps: np.ndarray) -> np.ndarray:
    """Row vector after each of a chain of 2x2 matrices (2, 2, n), scaled to add up to 1.

    The chain is cut into columns that are multiplied side by side, first to learn where
    each column starts and then to fill it in.
    """
    n = steps.shape[2]
    wide = -(-n // COLUMN)
    padded = np.concatenate([steps, np.broadcast_to(np.eye(2)[:, :, None], (2, 2, wide * COLUMN - n))], axis=2)
    columns = np.ascontiguousarray(padded.reshape(2, 2, wide, COLUMN).transpose(3, 0, 1, 2))
    whole = columns[0]
    for t in range(1, COLUMN):
        whole = whole[:, :1] * columns[t, 0] + whole[:, 1:] * columns[t, 1]
        if t % 8 == 0:
            whole /= whole.sum(axis=(0, 1))
    row = np.full((2, wide), 0.5)
    a, b = 0.5, 0.5
    for k, ((p, q), (r, s)) in enumerate((whole / whole.sum(axis=(0, 1))).transpose(2, 0, 1).tolist()):
        row[:, k] = a, b
        a, b = a * p + b * r, a * q + b * s
        a, b = a / (a + b), b / (a + b)
    out = np.empty((COLUMN, 2, wide))
    for t in range(COLUMN):
        row = row[0] * columns[t, 0] + row[1] * columns[t, 1]
        row /= row[0] + row[1]
        out[t] = row
    return out.transpose(1, 2, 0).reshape(2, -1)[:, :n]


def marginals(weight: np.ndarray, first: np.ndarray, move: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each token's probability of being toxic, and the expected number of each pair of neighbouring states.

    ``weight`` speaks for toxic, ``first`` marks where texts begin, ``move`` weighs pairs of states.
    """
    own = np.stack([np.ones(len(weight)), np.exp(np.clip(weight, -30, 30))])
    steps = np.exp(move)[:, :, None] * own
    steps[:, :, first] = own[:, first]  # nothing comes before
    forward = _pass(steps)
    back = np.full((2, len(weight)), 0.5)
    if len(weight) > 1:
        back[:, :-1] = _pass(steps[:, :, :0:-1].transpose(1, 0, 2))[:, ::-1]
    both = forward * back
    toxic = both[1] / (both[0] + both[1])
    pairs = forward[:, None, :-1] * steps[:, :, 1:] * back[:, 1:]
    pairs *= ~first[1:] / pairs.sum(axis=(0, 1))
    return toxic, pairs.sum(axis=2)


class Tagger:
    """Weights by feature, weights of neighbouring states, and those of a document's two figures."""

    def __init__(self, weights: dict[bytes, float], bias: float, move: np.ndarray):
        self.weights, self.bias, self.move = weights, bias, move
        self.final = np.array([-20.0, 0.0, 0.0])
        self._words: dict[bytes, float] = {}

    def __getstate__(self):
        return self.__dict__ | {"_words": {}}

    def weigh(self, words: list[bytes]) -> np.ndarray:
        if len(self._words) > KEPT_WORDS:
            self._words.clear()
        found = list(map(self._words.get, words))
        if None in found:
            get = self.weights.get
            for word in {w for w, weight in zip(words, found) if weight is None}:
                self._words[word] = self.bias + sum(get(f, 0.0) for f in features(word))
            found = map(self._words.__getitem__, words)
        return np.fromiter(found, float, len(words))

    def tag(self, texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(each word's probability, the document's figures) for each text."""
        held: list[np.ndarray] = []
        size = 0
        for i, text in enumerate(texts):
            held.append(self.weigh(text.lower().split()))
            size += len(held[-1])
            if size > TOKENS or i == len(texts) - 1:
                sizes = np.array([len(w) for w in held])
                first = np.zeros(size, bool)
                first[(np.cumsum(sizes) - sizes)[sizes > 0]] = True
                toxic = marginals(np.concatenate(held), first, self.move)[0] if size else np.zeros(0)
                for own in np.split(toxic, np.cumsum(sizes)[:-1]):
                    most = min(own.max(initial=1e-6), 1 - 1e-6)
                    yield own, np.array([1.0, np.log(own.sum() + 1e-3), np.log(most / (1 - most))])
                held, size = [], 0

    def score(self, figures: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(figures @ self.final, -30, 30)))


def _adam(gradient, start: np.ndarray, rounds: int, rate: float) -> np.ndarray:
    x, m, v = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for t in range(1, rounds + 1):
        g = gradient(x)
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        x -= rate * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.99 ** t)) + 1e-8)
    return x


def train(texts: list[bytes], toxic: np.ndarray, share: float) -> Tagger:
    """A tagger from documents labelled toxic or not; ``share`` of all documents are toxic.

    Every other document trains the field, and the rest set how its marginals make a score.
    """
    own = np.arange(len(texts)) % 2 == 0
    words = [t.lower().split() for t, mine in zip(texts, own) if mine]
    labels = toxic[own]
    seen, before = (Counter(), Counter()), defaultdict(set)
    for text, label in zip(words, labels):
        seen[int(label)].update(set(text))
        if label:
            for last, word in zip([b"", *text], text):
                before[word].add(last)
    # Toxic words: nine in ten of their documents are toxic once both classes weigh the same. They
    # follow at least three different words, for copies of one document repeat whatever it says.
    balance = labels.sum() / max(1, (~labels).sum())
    marked = {w for w, n in seen[1].items() if min(n, len(before[w])) >= 3 and n >= 9 * (balance * seen[0][w])}
    types = {w: i for i, w in enumerate(seen[0].keys() | seen[1].keys())}
    if not marked:
        return Tagger({}, -10.0, np.zeros((2, 2)))
    parts = []
    held: list[tuple[list[bytes], bool]] = []
    size = 0
    for i, (text, label) in enumerate(zip(words, labels)):
        held.append((text, bool(label)))
        size += len(text)
        if size and (size > TOKENS or i == len(words) - 1):
            token = np.fromiter((types[w] for t, _ in held for w in t), np.int64, size)
            truth = np.fromiter((toxic and w in marked for t, toxic in held for w in t), np.int64, size)
            first = np.fromiter((k == 0 for t, _ in held for k in range(len(t))), bool, size)
            follow = ~first[1:]
            pairs = np.bincount(2 * truth[:-1][follow] + truth[1:][follow], minlength=4).reshape(2, 2)
            parts.append((token, truth, first, pairs))
            held, size = [], 0
    number: dict[bytes, int] = {}
    sizes: list[int] = []

    def numbered() -> Iterator[int]:
        for word in types:
            found = features(word)
            sizes.append(len(found))
            for feature in found:
                yield number.setdefault(feature, len(number))

    which = np.fromiter(numbered(), np.int64)
    of = np.repeat(np.arange(len(types)), sizes)
    # A feature of a single word says no more than the word.
    useful = (np.bincount(which) > 1) | np.fromiter((f[:1] == b"=" for f in number), bool, len(number))
    names = [f for f, use in zip(number, useful) if use]
    of, which = of[useful[which]], (np.cumsum(useful) - 1)[which[useful[which]]]
    turns = cycle(parts)

    def gradient(x: np.ndarray) -> np.ndarray:
        token, truth, first, pairs = next(turns)
        weight = x[4] + np.bincount(of, x[5:][which], len(types))
        chance, expected = marginals(weight[token], first, x[:4].reshape(2, 2))
        error = np.bincount(token, chance - truth, len(types))
        by_feature = np.bincount(which, error[of], len(names))
        return np.r_[(expected - pairs).ravel(), error.sum(), by_feature] + RIDGE * x

    x = _adam(gradient, np.r_[np.zeros(4), -4.0, np.zeros(len(names))], STEPS, 0.2)
    tagger = Tagger({f: float(w) for f, w in zip(names, x[5:]) if abs(w) > 1e-3}, float(x[4]), x[:4].reshape(2, 2))
    rest = [t for t, mine in zip(texts, own) if not mine]
    truth = toxic[~own]
    if len(rest) and 0 < truth.sum() < len(truth):
        figures = np.stack([f for _, f in tagger.tag(rest)])
        each = np.where(truth, share / truth.mean(), (1 - share) / (1 - truth.mean())) / len(truth)

        def final(x: np.ndarray) -> np.ndarray:
            tagger.final = x
            return figures.T @ (each * (tagger.score(figures) - truth)) + 1e-4 * x

        tagger.final = _adam(final, np.array([-2.0, 1.0, 0.5]), 600, 0.05)
    return tagger


def fit(docs: DataFrame, labels: DataFrame, usable: Column) -> Tagger:
    """A tagger from ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic) where ``usable``, a test of doc_id, holds.

    At most ``SAMPLE`` documents of each class are read, chosen by a hash of their ids. An id
    with several labels is toxic if any is. Without examples of both, nothing is toxic.
    """
    known = labels.where(usable & F.col("doc_id").isNotNull() & F.col("toxic").isNotNull()).groupBy("doc_id").agg(
        F.max("toxic").alias("toxic"))
    counts = {r[0]: r[1] for r in known.groupBy((F.col("toxic") > 0).alias("toxic")).count().collect()}
    chosen = [known.where(test).orderBy(F.xxhash64("doc_id")).limit(SAMPLE) for test in ("toxic > 0", "toxic <= 0")]
    picked = F.broadcast(chosen[0].unionAll(chosen[1]))  # no more than twice SAMPLE rows
    rows = (docs.where(F.length("text") <= LONGEST).select("doc_id", "text").join(picked, "doc_id")
            .select("doc_id", "toxic", F.col("text").cast("binary").alias("text")).toArrow()
            .sort_by([("doc_id", "ascending"), ("text", "ascending")]))
    toxic = rows["toxic"].to_numpy().astype(float) > 0
    return train(rows["text"].to_pylist(), toxic, counts.get(True, 0) / max(1, sum(counts.values())))


def spans(text: bytes, toxic: np.ndarray) -> list[dict[str, int]]:
    """Character offsets of the runs of words that are more likely toxic than not."""
    hit = np.flatnonzero(toxic >= 0.5)
    if not len(hit):
        return []
    places = [m.span() for m in _WORD.finditer(text)]
    runs = np.split(hit, np.flatnonzero(np.diff(hit) > 1) + 1)
    return [{"start": len(text[:places[r[0]][0]].decode()), "end": len(text[:places[r[-1]][1]].decode())} for r in runs]


def score_documents(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``spans`` (start, end in characters) of every row's whole text.

    A null text counts as empty and has no spans. Repeated rows and rows with a null doc_id stay;
    other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() or b"" for t in batch.column(1)]
            found = [(spans(t, toxic), figures) for t, (toxic, figures) in zip(texts, shared.value.tag(texts))]
            if found:
                scores = shared.value.score(np.stack([f for _, f in found]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(scores), pa.array([s for s, _ in found], kind)], ["doc_id", "score", "spans"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        run, "doc_id bigint, score double, spans array<struct<start: bigint, end: bigint>>")


def drop_toxic(docs: DataFrame, tagger: Tagger, most: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``most``, all columns as they are."""
    shared = docs.sparkSession.sparkContext.broadcast(tagger)
    column = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(t.as_py() or "").encode() for t in batch.column(column)]
            if texts:
                scores = shared.value.score(np.stack([f for _, f in shared.value.tag(texts)]))
                yield batch.filter(pa.array(scores < most))

    return docs.mapInArrow(run, docs.schema)
