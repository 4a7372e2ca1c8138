"""Phrases, nearest neighbours and whitening against plain versions over small built tables."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from admitflow.llm import collocations, neighbours, whitening

VECTORS = "vec_id long, embedding array<double>, id long, v string, list int, x string"
TEXTS = "lang string, text string, block long, word string, count long"


def plain_collocations(rows, min_count, top):
    """Counts every phrase of every piece in dictionaries."""
    counts, total = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        own = counts.setdefault(lang, Counter())
        for piece in re.split("[.,;:!?\n-\r]", (text or "").encode().lower().decode()):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            own.update(tuple(words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    out = []
    for lang, own in counts.items():
        candidates = {p: a for p, a in own.items() if len(p) > 1 and a >= min_count}
        inside = {p[i : i + n] for p, a in candidates.items() for n in range(2, len(p)) for i in range(len(p) - n + 1) if 100 * a >= 80 * own[p[i : i + n]]}
        scored = []
        for p, a in candidates.items():
            score, k = min((2_000_000 * a // (own[p[:k]] + own[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        kept = sorted(s for s in scored if tuple(s[2].decode().split(" ")) not in inside)[:top]
        out += [(lang, i, p.decode(), -a, left, right, total[lang], -score) for i, (score, a, p, left, right) in enumerate(kept, 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def text_rows():
    rng = random.Random(3)
    rows = [("en", None), ("en", ""), (None, " \t "), ("fr", "!?"), (None, "one two three four five " * 8), ("en", "a" * 3_000)]
    for _ in range(150):
        words = [rng.choice("The the cat Sat on ÉTÉ été mat x\tx new york city hall".split(" ")) for _ in range(rng.randrange(120))]
        rows.append((rng.choice(["en", "en", "de", None]), " ".join(w + rng.choice(["", "", "", "", ",", "\n", " ", "\r\n"]) for w in words)))
    return rows + rows[-20:]


@pytest.mark.parametrize("min_count, top, broadcast", [(5, 2_000, True), (12, 7, False)])
def test_phrases_equal_plain_counts(spark, text_rows, min_count, top, broadcast, monkeypatch):
    monkeypatch.setattr(collocations, "BLOCK_BYTES", 2_000)
    monkeypatch.setattr(collocations, "TILE", 4)
    if not broadcast:
        monkeypatch.setattr(collocations, "SHARED", 0)
    docs = spark.createDataFrame([(*r, 1, "w", 2) for r in text_rows], TEXTS).repartition(3)
    got = sorted(map(tuple, collocations.collocations(docs, min_count, top).collect()))
    assert got == plain_collocations(text_rows, min_count, top)
    assert got


def test_crowded_tiles_count_like_sorted_pairs():
    rng = np.random.default_rng(1)
    ids = np.minimum(rng.zipf(1.3, 400_000), 60_000).astype(np.int32) - 2
    keys = collocations.pair_keys(ids)
    found, counts = collocations.count_pairs(keys)
    expected, n = np.unique(keys[keys >= 0], return_counts=True)
    order = found.argsort()
    assert (found[order] == expected).all() and (counts[order] == n).all()


def test_phrase_scores_pass_64_bits(spark):
    big = 9 * 10**18
    score = spark.range(1).select(collocations.cut_score(F.lit(big), F.lit(big), F.lit(big))).first()[0]
    assert score == 1_000_000


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, 1, "a", 2, "b") for i, v in rows], VECTORS).repartition(3)


@pytest.fixture(scope="module")
def vector_rows():
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(8, 12))
    rows = [(i, (centres[i % 8] + 0.3 * rng.normal(size=12)).tolist()) for i in range(900)]
    rows += [(1_000 + i, rows[100][1]) for i in range(60)]
    odd = [None, [], [0.0] * 12, [float("nan")] + [1.0] * 11, [float("inf")] * 12, [None] + [1.0] * 11, [-0.0] * 11 + [1.0], [0.0] * 11 + [1.0]]
    return rows + [(2_000 + i, v) for i, v in enumerate(odd)] + rows[:5]


def usable(rows):
    distinct = {i: v for i, v in rows if v and None not in v and np.isfinite(v).all()}
    return np.array(list(distinct)), np.array(list(distinct.values()))


def test_nearest_vectors(spark, vector_rows, monkeypatch):
    """Recall against brute force, exact distances, and equal vectors in the order of their ids."""
    monkeypatch.setattr(neighbours, "SAMPLE", 300)
    monkeypatch.setattr(neighbours, "PART", 20)
    found = neighbours.search(vectors(spark, vector_rows), F.col("vec_id") % 20 == 0, k=10).collect()
    ids, x = usable(vector_rows)
    ids, x = ids[x.any(axis=1)], x[x.any(axis=1)]
    by_query = {}
    for r in sorted(found):
        by_query.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    assert sorted(by_query) == sorted(ids[ids % 20 == 0].tolist())
    hits = 0
    for query, got in by_query.items():
        distance = np.sqrt(((x - x[ids == query]) ** 2).sum(axis=1))
        best = [i for i in ids[np.lexsort((ids, distance))].tolist() if i != query][:10]
        assert [rank for rank, _, _ in got] == list(range(1, 11))
        assert all(score == pytest.approx(distance[ids == i][0], abs=1e-12) for _, i, score in got)
        assert [(s, i) for _, i, s in got] == sorted((s, i) for _, i, s in got)
        hits += len({i for _, i, _ in got} & {*best})
        if query in range(1_000, 1_060):
            assert [i for _, i, _ in got] == best
    assert hits >= 0.95 * 10 * len(by_query)


def test_few_vectors_are_all_found(spark):
    rows = vectors(spark, [(0, [1.0, 0.0]), (1, [0.0, 2.0]), (2, [3.0, 3.0]), (None, [1.0, 1.0])])
    found = neighbours.search(rows, F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, pytest.approx(5**0.5)), (0, 2, 2, pytest.approx(13**0.5))]


def test_each_part_meets_its_queries_once(spark, monkeypatch):
    """However many queries there are, a part is compared once per share of them, and few candidates
    are left beyond a query's nearest list."""
    rng = np.random.default_rng(5)
    x = rng.normal(size=(3_000, 16)).astype(np.float32)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>").repartition(6)
    monkeypatch.setattr(neighbours, "QUERIES_AT_ONCE", 8)
    calls, compare = spark.sparkContext.accumulator(0), neighbours.nearest

    def counted(*given):
        calls.add(1)
        return compare(*given)

    monkeypatch.setattr(neighbours, "nearest", counted)
    found = neighbours.search(rows, F.col("vec_id") % 5 == 0, k=5).toPandas()
    assert 0 < calls.value <= 2 * 54  # two passes over the lists, the square root of the vectors
    near = np.sqrt(((x[::5, None].astype(float) - x[None]) ** 2).sum(axis=2))
    near[np.arange(600), np.arange(0, 3_000, 5)] = np.inf
    best = {(5 * q, i) for q, row in enumerate(near.argsort(axis=1)[:, :5].tolist()) for i in row}
    assert len(found) == 3_000 and len(best & {*zip(found["query_id"], found["vec_id"])}) >= 0.9 * len(best)
    assert all(near[q // 5, i] == s for q, i, s in zip(found["query_id"], found["vec_id"], found["score"]))


def test_whitening_equals_a_double_precision_solution(spark, vector_rows, monkeypatch):
    monkeypatch.setattr(whitening, "MERGED_AT_ONCE", 3)
    got = whitening.whiten(vectors(spark, vector_rows), components=4).toPandas()
    kept = [(i, v) for i, v in vector_rows if v and None not in v and np.isfinite(v).all()]
    x = np.floor(256 * np.array([v for _, v in kept])).astype(int)
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, components = np.linalg.eigh(np.cov(distinct.T, bias=True))
    assert len(got) == 4 * len(kept) and set(got["n"]) == {n}
    assert got["identity_error"].nunique() == 1 and got["identity_error"][0] < 1e-9
    deviations = {i: int(((n * row - sums) ** 2).sum()) for (i, _), row in zip(kept, x)}
    assert all(int(d) == deviations[i] for i, d in zip(got["vec_id"], got["deviation"]))
    for component in range(1, 5):
        own = got[got["component"] == component].drop_duplicates("vec_id").set_index("vec_id")["whitened"]
        expected = (x - sums / n) @ components[:, -component] / np.sqrt(values[-component])
        expected = dict(zip([i for i, _ in kept], expected))
        sign = np.sign(own.iloc[0] * expected[own.index[0]])
        assert all(abs(own[i] * sign - expected[i]) < 1e-9 for i in own.index)
        assert got[got["component"] == component]["explained"].iloc[0] == pytest.approx(values[-component] / values.sum(), rel=1e-9)


def test_whitening_without_variance_and_with_wide_numbers(spark):
    same = whitening.whiten(vectors(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).collect()
    assert [(r["component"], r["n"], r["deviation"], r["whitened"], r["identity_error"]) for r in same] == [(1, 1, 0, None, None), (2, 1, 0, None, None)] * 2
    wide = whitening.whiten(vectors(spark, [(1, [1e12, 0.0]), (2, [-1e12, 1.0]), (3, [0.0, 5.0])])).collect()
    assert {r["vec_id"]: int(r["deviation"]) for r in wide}[1] == (3 * 256 * 10**12) ** 2 + (256 * 6) ** 2


def test_close_eigenvalues_are_told_apart():
    """Random matrices with equal and nearly equal eigenvalues."""
    rng = np.random.default_rng(2)
    for _ in range(200):
        size = int(rng.integers(1, 12))
        near = rng.choice([0, 0, 1e-3, 1e-7, 1e-9, 1e-12], size) * rng.random(size)
        values = np.sort(rng.choice([0, 1, 2, 5], size).astype(np.longdouble) + near)[::-1]
        basis = np.linalg.qr(rng.normal(size=(size, size)))[0].astype(np.longdouble)
        for _ in range(3):
            basis = basis @ (1.5 * np.eye(size) - 0.5 * basis.T @ basis)
        matrix = (basis * values) @ basis.T
        found, vectors = whitening.eigenvectors((matrix + matrix.T) / 2)
        assert np.abs(found - values).max() < 1e-15
        assert np.abs(vectors.T @ vectors - np.eye(size)).max() < 1e-15
        assert np.abs(matrix @ vectors - vectors * found).max() < 1e-15


def test_empty_tables(spark):
    none = vectors(spark, [(1, None), (2, [])])
    assert neighbours.search(none, F.col("vec_id") > 0).collect() == [] == neighbours.search(none.limit(0), F.lit(True)).collect()
    assert whitening.whiten(none).collect() == [] == whitening.whiten(none.limit(0)).collect()
    assert collocations.collocations(spark.createDataFrame([], TEXTS)).collect() == []


def test_vectors_of_different_lengths_are_an_error(spark):
    with pytest.raises(Exception, match="entries in one column"):
        whitening.whiten(vectors(spark, [(1, [1.0]), (2, [1.0, 2.0])])).collect()
