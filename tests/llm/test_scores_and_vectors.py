"""Toxicity, hard negatives and whitening against brute force on small rows built here. All texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens.llm import hard_negatives, toxicity, whitening

VECTORS = "vec_id long, embedding array<float>, label int, x string, n int, key string"
INSULTS = ("blockhead", "nitwit", "dunce", "numbskull")


def rows(spark, vectors, labels=None, ids=None):
    """Vectors with extra columns whose names also occur inside the operators."""
    ids = ids or range(len(vectors))
    labels = labels or [0] * len(vectors)
    return spark.createDataFrame([(i, v, lbl, "x", 1, "k") for i, v, lbl in zip(ids, vectors, labels)], VECTORS).repartition(3)


def plain(rng, n):
    return " ".join("".join(rng.choices(("ka", "lo", "mi", "ter", "un", "sa", "bre"), k=rng.randint(1, 4))) for _ in range(n))


def toxic(rng, n):
    words = plain(rng, n).split()
    for at in rng.sample(range(n), max(2, n // 30)):
        words[at] = rng.choice(INSULTS) + rng.choice(("", "s", "ish"))
    return " ".join(words)


def fitted(spark, labelled):
    """A model of (text, label) pairs; the key of the last row is null, and the first label is given twice."""
    keys = [*range(len(labelled) - 1), None][-len(labelled):] if labelled else []
    docs = spark.createDataFrame([(k, t, "en", 1) for k, (t, _) in zip(keys, labelled)], "doc_id long, text string, pick string, toxic int")
    labels = spark.createDataFrame([(k, y, "x") for k, (_, y) in zip(keys[:1] + keys, labelled[:1] + labelled)],
                                   "doc_id long, toxic int, text string")
    return toxicity.fit(docs.repartition(3), labels)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = [(toxic(rng, rng.randint(20, 200)), 1) if i % 4 == 0 else (plain(rng, rng.randint(20, 200)), 0) for i in range(800)]
    odd = [(None, 1), ("", 0), (plain(rng, 30), None), (texts[0][0], 1), (texts[0][0], 1)]
    return fitted(spark, texts + odd)


def test_toxic_texts_are_told_from_ordinary_ones(spark, model):
    rng = random.Random(2)
    texts = [(i, toxic(rng, rng.randint(20, 300)) if i % 2 else plain(rng, rng.randint(20, 300)), 0.5) for i in range(200)]
    got = toxicity.score(spark.createDataFrame(texts, "id long, text string, score double"), model)
    assert got.columns == ["id", "text", "score", "predicted"]
    found = {r.id: r for r in got.collect()}
    assert all((r.score >= 0.5) == (r.predicted == 1) and 0 <= r.score <= 1 for r in found.values())
    assert sum(found[i].predicted == i % 2 for i in range(200)) >= 190


def test_odd_texts_are_scored_too(spark, model):
    rng = random.Random(3)
    long = plain(rng, 200_000)
    texts = [None, "", "!!", "한국어 \U0001f600", "a" * 100_000, long, long + " " + " ".join(toxic(rng, 200) for _ in range(100))]
    got = toxicity.score(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, text string"), model)
    said = [r.predicted for r in got.orderBy("id").collect()]
    assert said == [0, 0, 0, 0, 0, 0, 1]


@pytest.mark.parametrize("texts", [[], [("one", 1)], [("one", 0), ("two", 0)], [(None, 1), ("a b", 5)]])
def test_without_both_labels_all_texts_score_alike(spark, texts):
    model = fitted(spark, texts)
    got = toxicity.score(spark.createDataFrame([("x",), ("you dunce",), (None,)], "text string"), model).collect()
    assert len({r.score for r in got}) == 1 and all(r.predicted == 0 for r in got)


def mined(vectors, labels, ids, anchors, keep=5):
    """Hard negatives by comparing every anchor with every row."""
    x = [None if v is None or any(c is None or not np.isfinite(c) for c in v) else np.floor(np.float32(v).astype(float) * 256).astype(int)
         for v in vectors]
    use = [i for i in range(len(x)) if x[i] is not None and labels[i] is not None and ids[i] is not None and len(x[i]) == 4]
    out = []
    for a in use:
        if not anchors(ids[a]):
            continue
        order = sorted((-int(x[a] @ x[b]), ids[b], labels[b]) for b in use if b != a)
        for score, positive, _ in [o for o in order if o[2] == labels[a]][:keep]:
            window = [o for o in order if o[2] != labels[a] and 80 * -score <= 100 * -o[0] <= 100 * -score][:keep]
            out += [(ids[a], positive, rank, o[1], -score, -o[0]) for rank, o in enumerate(window, 1)]
    return sorted(out)


@pytest.mark.parametrize("size, block", [(300, 16), (40, 2048), (7, 3)])
def test_hard_negatives_match_brute_force(spark, size, block):
    rng = np.random.default_rng(size)
    vectors = np.round(rng.normal(0.3, 0.5, (size, 4)), 1).tolist()  # coarse, so that scores tie
    vectors[size // 3:size // 2] = [vectors[0]] * (size // 2 - size // 3)
    labels, ids = rng.integers(0, 3, size).tolist(), rng.permutation(size).tolist()
    vectors += [None, [], [1.0, None, 0.0, 0.0], [float("nan")] * 4, [float("inf")] * 4, [1.0] * 3, [1.0] * 4, [0.0] * 4, [1.0] * 4]
    labels += [1, 1, 1, 1, 1, 1, None, 1, 2]
    ids += [size + i for i in range(8)] + [None]
    got = hard_negatives.mine(rows(spark, vectors, labels, ids), F.col("vec_id") % 5 == 0, anchor_block=block, row_block=block)
    assert sorted(map(tuple, got.collect())) == mined(vectors, labels, ids, lambda i: i % 5 == 0)


def test_hard_negatives_of_repeated_keys_and_empty_tables(spark):
    got = hard_negatives.mine(rows(spark, [[1.0], [1.0], [1.0]], [1, 1, 2], [0, 0, 3]), F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in got] == [(0, 0, 1, 3, 256 ** 2, 256 ** 2)] * 2
    for none in ([], [None], [[]]):
        assert hard_negatives.mine(rows(spark, none), F.col("vec_id") == 0).count() == 0


def test_sums_of_squares_are_exact():
    rng = random.Random(5)
    for bits in (4, 30, 61):
        values = [[rng.randint(-2 ** bits, 2 ** bits) for _ in range(3)] for _ in range(200)]
        assert whitening.square_sums(np.array(values)) == [sum(r[i] ** 2 for r in values) for i in range(3)]


def test_whitening_matches_a_direct_decomposition(spark):
    rng = np.random.default_rng(6)
    vectors = (rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6))).astype(np.float32)
    listed = vectors.tolist() + [vectors[0].tolist()] * 50 + [None, [], [None] * 6, [float("nan")] * 6, [1.0] * 5]
    got = whitening.whiten(rows(spark, listed), components=4).toPandas()
    x = np.floor(vectors.astype(float) * 64).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    centred = fit - sums / n
    e, v = np.linalg.eigh(centred.T @ centred / n)
    e, v = e[::-1], v[:, ::-1]
    assert sorted(got["vec_id"].unique()) == list(range(450)) and len(got) == 450 * 4 and (got["n"] == n).all()
    wide = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()[:400]
    expected = (x - sums / n) @ v[:, :4] / np.sqrt(e[:4])
    assert np.allclose(np.abs(wide), np.abs(expected), atol=1e-9)
    assert np.allclose(np.sign(wide[:, 0] * expected[:, 0]).sum() ** 2, 400 ** 2)
    first = got[got["component"] == 1].set_index("vec_id").sort_index()
    assert first["deviation"][:400].tolist() == ((n * x - sums) ** 2).sum(1).tolist()
    assert np.allclose(got.groupby("component")["explained"].first(), e[:4] / e.sum())
    assert got["identity_error"].nunique() == 1 and got["identity_error"][0] < 1e-9


def test_whitening_without_variance_gives_no_rows(spark):
    for listed in ([], [None], [[]], [[1.0, 2.0]], [[1.0, 2.0]] * 5):
        assert whitening.whiten(rows(spark, listed)).count() == 0
    two = whitening.whiten(rows(spark, [[1.0, 2.0], [2.0, 2.0]])).collect()
    assert [(r.vec_id, r.component, r.deviation) for r in sorted(two)] == [(0, 1, 64 ** 2), (1, 1, 64 ** 2)]
