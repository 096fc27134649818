"""Clustering, phrases and chat formatting against plain versions on small rows.

All vectors, texts and conversations here are made up for the tests.
"""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rostersync.llm import chat_format, collocations, jobs, rotated_centroids

VECTORS = "vec_id bigint, embedding array<float>, cluster string, x int"
DOCS = "doc_id bigint, lang string, text string, n bigint, w1 string"
TURNS = "conv_id bigint, turn bigint, role string, text string, segments int"


def plain_clusters(rows, size, scale=1024, k=8, rounds=10):
    kept = [(i, [math.floor(float(v) * scale) for v in e]) for i, e in rows
            if e is not None and len(e) == size and all(v is not None and math.isfinite(v) for v in e)]
    key = lambda r: (r[0] is None, hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1])
    centroids = [x for _, x in sorted(kept, key=key)[:k]]

    def near(x):
        return min((sum((a - b) ** 2 for a, b in zip(x, c)), j) for j, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, x in kept:
            groups.setdefault(near(x)[1], []).append(x)
        for j, xs in groups.items():
            centroids[j] = [sum(col) // len(xs) for col in zip(*xs)]
    found = [(i, *near(x)) for i, x in kept]
    total = sum(d for _, d, _ in found)
    each = Counter()
    for _, d, j in found:
        each[j] += d
    return Counter((i, j, d, each[j], total, hashlib.sha256(",".join(map(str, centroids[j])).encode()).hexdigest()) for i, d, j in found)


@pytest.mark.parametrize("size", [4, 12])
def test_clusters_match_plain_k_means(spark, size):
    rng = random.Random(size)
    rows = [(i, [rng.gauss(3 * (i % 5), 1) for _ in range(size)]) for i in range(300)]
    rows += [rows[0], rows[1], (1000, rows[2][1]), (None, rows[3][1]), (1001, None), (1002, [0.5]), (1003, [None] * size),
             (1004, [float("nan")] * size), (1005, [float("inf")] * size), (1006, [0.0] * size)]
    frame = spark.createDataFrame([(*r, "clash", 1) for r in rows], VECTORS)
    rows = [tuple(r) for r in frame.select("vec_id", "embedding").collect()]  # as floats
    got = rotated_centroids.cluster_vectors(frame, size=size, axes=3).collect()
    assert Counter(map(tuple, got)) == plain_clusters(rows, size)


@pytest.mark.parametrize("rows", [[], [(7, [1.0, 2.0])], [(7, [1.0, 2.0])] * 3, [(1, None)]])
def test_few_vectors_give_few_clusters(spark, rows):
    frame = spark.createDataFrame([(*r, None, None) for r in rows], VECTORS)
    got = rotated_centroids.cluster_vectors(frame, size=2, axes=1).collect()
    assert Counter(map(tuple, got)) == plain_clusters(rows, 2)


def plain_phrases(docs, least, share, top):
    counts, words = {}, Counter()
    for lang, text in docs:
        lang = lang if lang is not None else "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            ws = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(ws)
            for k in (1, 2, 3):
                counts.setdefault(lang, Counter()).update(tuple(ws[i:i + k]) for i in range(len(ws) - k + 1))
    out = []
    for lang, f in counts.items():
        rows = []
        for p, a in f.items():
            if len(p) < 2 or a < least:
                continue
            if len(p) == 2 and any(len(q) == 3 and b >= least and p in (q[:2], q[1:]) and 100 * b >= share * a for q, b in f.items()):
                continue
            score, _, l, r = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, words[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top])]
    return Counter(out)


@pytest.mark.parametrize("top", [2000, 5])
def test_phrases_match_plain_counts(spark, top):
    rng = random.Random(5)
    words = "the The of cat é ab ab-c x1 漢字".split()
    docs = [(rng.choice(["en", "de", None, ""]), "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t ", ". ", "\n"]) for _ in range(rng.randint(1, 80))))
            for _ in range(120)]
    docs += [docs[0], ("en", None), ("en", ""), ("xx", " . ,"), ("en", "of the cat " * 400)]
    frame = spark.createDataFrame([(i, *d, 3, "clash") for i, d in enumerate(docs)], DOCS)
    got = collocations.collocations(frame, top=top, passes=3).collect()
    assert Counter(map(tuple, got)) == plain_phrases(docs, 10, 50, top)
    assert collocations.collocations(frame.limit(0)).count() == 0


def test_large_counts_are_multiplied_exactly(spark):
    a = spark.createDataFrame([(3 * 10**12, 3 * 10**12 + 1, 3 * 10**12 + 7)], "a bigint, f bigint, g bigint")
    cut = a.select(collocations._cut(1, "f", "g").alias("c")).first().c
    assert cut.score == 10**6 * (3 * 10**12) ** 2 // ((3 * 10**12 + 1) * (3 * 10**12 + 7))


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_conversations_read_back_as_said(spark):
    rng = random.Random(9)
    marks = [*chat_format.Template().controls, "\\", "[", "<", "/s>", "INST]", "ok", "\n", "é漢", "$1", "[\\INST]", "<\\\\s>", ""]
    say = lambda: "".join(rng.choices(marks, k=rng.randint(0, 9)))
    rows = [(c, t, ("user", "assistant")[t % 2], say()) for c in range(80) for t in range(rng.randint(1, 7))]
    rows += [(100, 0, "system", "be brief"), (100, 1, "user", "x" * 300_000), (100, 2, "assistant", None),
             (101, 0, "tool [SAYS]", say()), (101, 1, None, "no role"), (101, 1, None, "no role"),
             (102, None, "user", "first"), (102, 5, "assistant", "last"), (None, 0, "user", "no id")]
    frame = spark.createDataFrame([(*r, 1) for r in rows], TURNS)
    want = {}
    for c, t, role, text in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        want.setdefault(c, []).append((role or "", text or ""))
    got = {r.conv_id: r for r in jobs.conversation_digests(frame).collect()}
    assert got.keys() == want.keys()
    for c, turns in want.items():
        learned = "".join(text for role, text in turns if role == "assistant")
        assert (got[c].n_turns, got[c].turns_sha256) == (len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)))
        assert (got[c].loss_chars, got[c].loss_sha256) == (len(learned), digest(learned))
        assert got[c].formatted_chars >= sum(len(t) for _, t in turns)
    assert jobs.conversation_digests(frame.limit(0)).count() == 0


@pytest.mark.parametrize("roles, breach", [("sua", None), ("ua", None), ("uau", None), ("a", 0), ("uaa", 2), ("usa", 1), ("su?a", 2), ("uua", 1)])
def test_turn_order_is_checked(spark, roles, breach):
    names = {"s": "system", "u": "user", "a": "assistant", "?": None}
    frame = spark.createDataFrame([(1, i, names[r], "text") for i, r in enumerate(roles)], "conv_id int, turn int, role string, text string")
    assert chat_format.format_conversations(frame).first().breach == breach


def test_template_marks_must_be_told_apart():
    with pytest.raises(ValueError):
        chat_format.Template(marks={"user": ("<<u>>", "</u>")})
    with pytest.raises(ValueError):
        chat_format.Template(marks={"user": ("[INST", "[INST]")})


def test_only_learned_text_has_the_loss_flag(spark):
    frame = spark.createDataFrame([(1, 0, "user", "hi"), (1, 1, "assistant", "<s>yes")], "conv_id int, turn int, role string, text string")
    segments = chat_format.format_conversations(frame).first().segments
    assert [(s.text, s.loss) for s in segments if s.text] == [
        ("[INST]", False), ("hi", False), ("[/INST]", False), ("<s>", False), ("<\\s>yes", True), ("</s>", False)]
