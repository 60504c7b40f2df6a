"""Sharding, clustering and whitening of small made-up rows, against direct computations."""

import zlib

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelscope.llm import clustering, sharding, vectors, whitening


def _fill(sizes, capacity):
    """Shards that are filled in order, as lists of places."""
    shards, left = [], 0
    for i, size in enumerate(sizes):
        if size > left:
            shards.append([])
            left = capacity
        shards[-1].append(i)
        left -= size
    return shards


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(1, 400), min_size=1, max_size=300), st.integers(1, 6))
def test_capacity_is_the_smallest_that_works(spark, sizes, shards):
    ends = np.cumsum(sizes).tolist()
    want = next(c for c in range(max(sizes), sum(sizes) + 1) if len(_fill(sizes, c)) <= shards)
    frame = spark.createDataFrame([(e,) for e in ends], "end long").coalesce(1)
    for at_once in (sharding.ENDS, 1):  # all ends at once, and few of them in several passes
        capacity, cuts = sharding.smallest_capacity(frame, ends[-1], max(sizes), shards, at_once)
        assert capacity == want and cuts == [ends[places[-1]] for places in _fill(sizes, want)]


SCHEMA = "doc_id long, text string, shard string, slot string, size string"


def _documents():
    texts = [None, "", "", "é" * 7, "hot", "a " * 40_000, *(f"text {i} " * (i % 9 + 1) for i in range(400))]
    return [(i if i % 50 else None, t, "x", "y", "z") for i, t in enumerate(texts + ["hot"] * 300)]


def test_shards_keep_groups_whole(spark, tmp_path):
    rows = _documents()
    documents = spark.createDataFrame(rows, SCHEMA)
    got = sharding.shard_rows(documents, 8).toPandas()
    assert len(got) == len(rows)
    for _, slots in got.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    texts = {i: t or "" for i, t, *_ in rows if i is not None}
    named = got.dropna(subset="doc_id")
    assert all((r.size_, r.text_crc32) == (len(texts[r.doc_id].encode()) + 1, zlib.crc32(texts[r.doc_id].encode()))
               for r in named.rename(columns={"size": "size_"}).itertuples())
    where = {}
    for r in named.itertuples():
        assert where.setdefault(texts[r.doc_id], r.shard) == r.shard
    sizes = got.groupby("shard")["size"].sum().sort_values()
    assert len(sizes) == 8 and sizes.iloc[-1] == 80_001  # the long text has a shard of its own
    assert sizes.iloc[-2] - sizes.iloc[0] < 1300  # the hot text's group
    sharding.write_shards(documents, 8, str(tmp_path / "shards"), shard_col="part")
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert written.count() == len(rows) and written.select("part").distinct().count() == 8
    with pytest.raises(ValueError, match="shard_col"):
        sharding.write_shards(documents, 8, str(tmp_path / "other"))


def test_few_or_no_documents_leave_shards_empty(spark):
    few = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "doc_id long, text string")
    got = {r["doc_id"]: r["shard"] for r in sharding.shard_rows(few, 5).collect()}
    assert got[1] == got[2] != got[3]
    assert sharding.shard_rows(few.where("doc_id > 3"), 5).count() == 0


def _points(seed=4, n=400, width=12):
    rng = np.random.default_rng(seed)
    centres = rng.integers(-300, 300, (6, width))
    points = centres[rng.integers(0, 6, n)] + rng.integers(-40, 40, (n, width))
    points[n // 2:n // 2 + 90] = points[0]  # one vector repeated
    return points


def test_bounds_never_exceed_distances():
    x, centres = _points(), _points(5, 9)
    pivots = np.unique(centres, axis=0)[:4]
    near, centre_near, between = (np.sqrt(clustering.squared(a[:, None], pivots)) for a in (x, centres, pivots))
    bounds = clustering.lower_bounds(near, centre_near, between)
    true = np.sqrt(clustering.squared(x[:, None], centres))
    assert (bounds <= true).all() and (bounds > true / 2).mean() > 0.2


def test_clusters_equal_a_direct_search(spark):
    x = _points()
    rows = [(i if i else None, p.tolist(), 1.0, 2) for i, p in enumerate(x)]
    points = spark.createDataFrame(rows, "vec_id long, vector array<long>, cluster double, inertia int").repartition(3)
    got = clustering.cluster_vectors(points, clusters=8, rounds=3, order=F.coalesce("vec_id", F.lit(0))).toPandas()
    centres = x[:8].copy()
    for step in range(4):
        distance = ((x[:, None] - centres) ** 2).sum(-1)
        cluster = distance.argmin(1)  # the first of equally near ones
        if step < 3:
            centres = np.array([x[cluster == c].sum(0) // (cluster == c).sum() if (cluster == c).any() else centres[c] for c in range(8)])
    best = distance.min(1)
    assert len(got) == len(x)
    for r in got.fillna(0).itertuples():
        i = int(r.vec_id)
        assert (r.cluster, r.distance, r.cluster_inertia, r.inertia) == (cluster[i], best[i], best[cluster == cluster[i]].sum(), best.sum())
        assert list(r.centroid) == centres[cluster[i]].tolist()


def test_clusters_of_few_and_of_large_vectors(spark):
    schema = "vec_id long, vector array<long>"
    one = spark.createDataFrame([(1, [3, 4]), (2, [3, 4])], schema)
    assert {r["cluster"] for r in clustering.cluster_vectors(one, 16, 2, F.col("vec_id")).collect()} == {0}
    assert clustering.cluster_vectors(one.where("vec_id > 2"), 16, 2, F.col("vec_id")).count() == 0
    with pytest.raises(Exception, match="a component is"):
        clustering.cluster_vectors(spark.createDataFrame([(1, [1 << 40])], schema), 1, 1, F.col("vec_id"))


def test_finite_and_scaled(spark):
    values = [[0.5, -0.01], [None, 1.0], None, [float("nan"), 1.0], [float("-inf"), 1.0], []]
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v array<float>")
    kept = frame.where(vectors.finite(F.col("v"))).select("i", vectors.scaled(F.col("v"), 64, 5).alias("v")).collect()
    assert {r["i"]: r["v"] for r in kept} == {0: [37, 4], 5: []}


def test_whitening_equals_a_direct_computation(spark):
    x = _points() + 1_000_000
    rows = [(i if i else None, p.tolist(), "a", "b") for i, p in enumerate(x)]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>, row string, whitened string").repartition(3)
    got = whitening.whiten(frame, 5).toPandas().fillna({"vec_id": 0}).sort_values("vec_id")
    once = np.unique(x, axis=0)
    centred = once - once.mean(axis=0)
    variances, directions = np.linalg.eigh(centred.T @ centred / len(once))
    want = (x - once.mean(axis=0)) @ directions[:, :-6:-1] / np.sqrt(variances[:-6:-1])
    found = np.array(got["whitened"].tolist())
    assert np.allclose(found * np.sign((found * want).sum(axis=0)), want, atol=1e-9)
    assert np.allclose(got["explained"].iloc[0], variances[:-6:-1] / variances.sum())
    assert (got["n"] == len(once)).all() and list(got["sums"].iloc[0]) == once.sum(axis=0).tolist()
    assert got["identity_error"].max() < 1e-9


def test_whitening_without_variance(spark):
    flat = spark.createDataFrame([(i, [7, i % 2, 1]) for i in range(6)], "vec_id long, vector array<long>")
    assert {len(r["whitened"]) for r in whitening.whiten(flat, 3).collect()} == {1}
    assert {len(r["whitened"]) for r in whitening.whiten(flat.where("vec_id = 1"), 3).collect()} == {0}
    assert whitening.whiten(flat.where("vec_id > 6"), 3).count() == 0
