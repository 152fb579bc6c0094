"""Filter audits, clusters and repeated passages of words against plain statements of the same rules, on small made-up tables."""

import hashlib
import math
import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadloom.llm import audit, centroids, passages

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


# ---- filters in every order ----


def rejected(rows):
    """The letters of the filters that reject each document."""
    first = {}
    for i, text in rows:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    for i, text in rows:
        text = text or ""
        words = WORDS.findall(text)
        yield {x for x, fails in zip("ABCDE", (
            len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            re.search(r"[#$%&*|]", text), i is not None and first[text] < i), strict=True) if fails}


def test_every_order_of_filters(spark, docs, odd_rows):
    rng = random.Random(4)
    varied = lambda n, *more: " ".join([*(f"w{rng.randrange(10 ** 6)}" for _ in range(n)), *more])
    rows = [*odd_rows, *((100 + k, varied(120)) for k in range(9)), (200, varied(130, "#")), (201, varied(130, "ABC" * 200)), (202, varied(99, "x"))]
    rows += [(300 + k, rows[-1][1]) for k in range(3)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in {i for i, _ in rows if i} if rng.random() < 0.8]
    lang = {i: ["en", "de", None, ""][(i or 0) % 4] for i, _ in rows}
    table = spark.createDataFrame([(i, t, lang[i]) for i, t in rows], "doc_id long, text string, lang string")
    marks = spark.createDataFrame([*labels, labels[0]], "doc_id long, quality int, toxic int")
    got = {(r.part, r.filter_order, r.step): r for r in audit.audit_filters(table, marks).collect()}

    good, toxic = ({i for i, *x in labels if x[k] == 1} for k in (0, 1))
    fails, want, shapley = list(zip(rows, rejected(rows), strict=True)), {}, Counter()
    for part in {x or "" for x in lang.values()}:
        mine = [(i, f) for (i, _), f in fails if (lang[i] or "") == part]
        for order in permutations("ABCDE"):
            left = mine
            for step, name in enumerate(order, 1):
                gone, left = [d for d in left if name in d[1]], [d for d in left if name not in d[1]]
                shapley[part, name] += len(gone)
                want[part, "".join(order), step] = (
                    len(left), len(gone), sum(name in f for _, f in mine) - len(gone), sum(f == {name} for _, f in mine),
                    sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone))
    assert got.keys() == want.keys() and len(want) == 3 * 600
    for key, values in want.items():
        r = got[key]
        assert (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost) == values, key
        assert r.shapley == shapley[key[0], key[1][key[2] - 1]]


@pytest.mark.parametrize("n", [0, 1, 2, 3, 4, 5, 100, 4097])
def test_counts_of_bits(n):
    words = np.random.default_rng(n).integers(0, 1 << 32, n, np.uint32)
    assert audit.positional_counts(words).tolist() == [int((words >> np.uint32(b) & 1).sum()) for b in range(32)]


def test_no_documents_no_audit(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit.audit_filters(docs([]).withColumn("part", F.lit(1)), labels).collect() == []


# ---- clusters ----


def plain_clusters(rows, k, rounds, size):
    good = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(good, key=lambda r: (r[0] is None, hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    centres = [v for _, v in order[:k]]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    assign = lambda: [min((far(v, c), n) for n, c in enumerate(centres)) for _, v in good]
    for _ in range(rounds):
        chosen = assign()
        for n in range(len(centres)):
            mine = [v for (_, v), (_, m) in zip(good, chosen, strict=True) if m == n]
            if mine:
                centres[n] = [sum(x) // len(mine) for x in zip(*mine, strict=True)]
    return [(i, n, d) for (i, _), (d, n) in zip(good, assign(), strict=True)], centres


@pytest.mark.parametrize(("size", "k", "spread"), [(8, 7, 0.02), (8, 7, 1.0), (3, 12, 0.3), (2, 1, 0.5)])
def test_clusters(spark, size, k, spread):
    """Tight and loose groups, ties on a grid of few values, more pivots than dimensions, and rows that cannot be used."""
    rng = random.Random(size + k)
    middles = [[rng.uniform(-2, 2) for _ in range(size)] for _ in range(5)]
    rows = [(i, [round(m + rng.gauss(0, spread), 2 if i % 2 else 0) for m in middles[i % 5]]) for i in range(300)]
    rows += [(400, None), (401, []), (402, [1.0] * (size + 1)), (403, [float("nan")] * size), (404, [None] * size), (405, [float("inf")] * size),
             (None, [0.5] * size), rows[7], rows[7]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("row", F.lit("mine")).withColumn("cluster", F.lit("old"))
    rows = [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v]) for i, v in rows]
    got, centres = centroids.cluster_vectors(table, k, 4, size)
    want, plain = plain_clusters(rows, k, 4, size)
    key = lambda r: (r[0] is None, *map(str, r))
    assert sorted([(r.vec_id, r.cluster, r.distance) for r in got.collect()], key=key) == sorted(want, key=key)
    assert centres.tolist() == plain and got.columns == ["vec_id", "embedding", "row", "cluster", "distance"]


def test_bounds_hold_and_filter():
    """Bounds never rule out the nearest centroid, and spare most comparisons where groups are tight."""
    rng = np.random.default_rng(3)
    middles = rng.integers(-500, 500, (20, 64))
    points = middles[rng.integers(0, 20, 2000)] + rng.integers(-5, 6, (2000, 64))
    simplex = centroids.Simplex(middles[:12])
    a, b = simplex.apexes(points), simplex.apexes(middles)
    low = ((a[:, None] - b) ** 2).sum(2)
    high = low + 4 * np.outer(a[:, -1], b[:, -1])
    real = ((points[:, None] - middles) ** 2).sum(2)
    assert (low <= real * (1 + 1e-9) + 1e-3).all() and (high >= real * (1 - 1e-9) - 1e-3).all()
    assert (low <= high.min(1)[:, None]).sum() < 0.7 * low.size


def test_no_vectors_no_clusters(spark):
    table = spark.createDataFrame([(1, None), (2, [1.0])], "vec_id long, embedding array<float>")
    assert centroids.cluster_vectors(table)[0].collect() == []


# ---- repeated passages of words ----


def plain_cut(rows, length):
    data = [WORDS.findall(t or "") for _, t in rows]
    often = Counter(tuple(w[k:k + length]) for w in data for k in range(len(w) - length + 1))
    for words in data:
        gone = set()
        for k in range(len(words) - length + 1):
            if often[tuple(words[k:k + length])] > 1:
                gone |= {*range(k, k + length)}
        yield len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)


def passage_rows(odd_rows):
    rng = random.Random(8)
    text = lambda n: " ".join(f"{rng.choice(['a', 'é', 'X'])}{rng.randrange(500)}" for _ in range(n))
    p, q = text(90), text(60)
    new = [text(100) + "\n" + p + " " + text(30), p.replace(" ", "  \t") + " end", q + " x " + q, " ".join(q.split()[:40]) + " y " + " ".join(q.split()[41:]),
           "go " * 200, text(35), "ab cd " * 17 + "ab", p + " " + q, " ".join(p.split()[3:39]), text(34)]
    return [*((i or 0, t) for i, t in odd_rows), *((1000 + k, t) for k, t in enumerate(new)), *((2000 + k, text(20) + " " + p + " " + text(20)) for k in range(40))]


@pytest.mark.parametrize("bits", [26, 16])
def test_repeated_word_passages(docs, odd_rows, bits):
    rows = passage_rows(odd_rows)
    got = sorted((r.doc_id, r.n_words, sum(s["to"] - s["from"] for s in r.removed), r.kept) for r in passages.cut_passages(docs(rows), bits=bits).collect())
    assert got == sorted((i, *w) for (i, _), w in zip(rows, plain_cut(rows, 35), strict=True))


def test_texts_longer_than_a_chunk(docs, odd_rows, monkeypatch, spark):
    """Runs, chunks and pieces of a text end anywhere; nothing may be lost there."""
    rows = passage_rows(odd_rows)
    rows = [(k, t) for k, t in enumerate([*(t or "" for _, t in rows), " ".join(t or "" for _, t in rows[-60:])])]
    want = [w for w in plain_cut(rows, 20)]
    texts = [(t or "").encode() for _, t in rows]
    monkeypatch.setattr(passages, "_CHUNK", 64)
    monkeypatch.setattr(passages, "_PIECE", 50)
    passages._powers.cache_clear()
    import pyarrow as pa
    batch = pa.RecordBatch.from_pydict({"doc": pa.array(range(len(rows)), pa.int64()), "text": pa.array(texts, pa.binary())})
    seen, where = Counter(), []
    for hashed, doc, place, first, last, _ in passages._runs([batch], 20):
        for d, at, a, b in zip(doc, place, first, last, strict=True):
            for k in range(b - a + 1):
                h = int(hashed(np.array([a + k]), np.array([a + k + 20]))[0])
                seen[h] += 1
                where.append((int(d), int(at) + k, h))
    gone = [set() for _ in rows]
    for d, at, h in where:
        if seen[h] > 1:
            gone[d] |= {*range(at, at + 20)}
    assert [len(g) for g in gone] == [n for _, n, _ in want]
    passages._powers.cache_clear()


def test_passages_of_odd_tables(docs, odd_rows):
    clashing = ["row", "doc", "kept", "n_words", "cuts", "first", "anchor", "windows", "from", "at", "n"]
    out = passages.cut_passages(docs(odd_rows).withColumns({c: F.lit("mine") for c in clashing}))
    assert len(out.columns) == len(set(out.columns))
    assert all(r["row"] == r["cuts"] == r["at"] == "mine" for r in out.collect()) and out.count() == len(odd_rows)
    assert passages.cut_passages(docs([])).collect() == []
