"""Nearest neighbours against brute force, and the Hilbert curve itself."""

import numpy as np
from pyspark.sql import functions as F

from storeledger.llm.nearest import hilbert_keys, nearest_neighbours, neighbours_of_sampled_vectors

SCHEMA = "vec_id long, embedding array<float>, score string"


def exact(vectors, query, k=20):
    found = [(-sum(a * b for a, b in zip(v, vectors[query], strict=True)), i) for i, v in vectors.items() if i != query]
    return [i for _, i in sorted(found)[:k]]


def test_curve_visits_every_cell_by_single_steps():
    for dims, bits in ((2, 4), (3, 3)):
        grid = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dims, indexing="ij"), -1).reshape(-1, dims)
        keys = hilbert_keys(grid, bits)
        assert sorted(keys) == list(range(len(grid)))
        assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_queries_meet_a_block_in_parts(spark, monkeypatch):
    from storeledger.llm import nearest

    random = np.random.default_rng(4)
    vectors = {i: [float(a) for a in v] for i, v in enumerate(random.normal(size=(300, 12)))}
    df = spark.createDataFrame([(i, v, "") for i, v in vectors.items()], SCHEMA)

    def found():
        return sorted(map(tuple, nearest_neighbours(df, F.lit(True), k=5, recall=1.0).collect()))

    whole = found()
    monkeypatch.setattr(nearest, "_QUERIES", 16)
    assert found() == whole and len(whole) == 5 * len(vectors)


def test_recall_on_clustered_vectors(spark):
    random = np.random.default_rng(2)
    centres = random.normal(size=(40, 16))
    x = np.repeat(centres, 75, axis=0) + 0.2 * random.normal(size=(3000, 16))
    vectors = {i: [float(np.float32(a)) for a in v] for i, v in enumerate(x)}
    df = spark.createDataFrame([(i, v, "") for i, v in vectors.items()], SCHEMA)
    rows = nearest_neighbours(df, F.col("vec_id") % 50 == 0).collect()
    hits = 0
    for query in range(0, 3000, 50):
        own = sorted((r for r in rows if r["query_id"] == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 21))
        assert [(-r["score"], r["vec_id"]) for r in own] == sorted((-r["score"], r["vec_id"]) for r in own)
        hits += len({r["vec_id"] for r in own} & set(exact(vectors, query)))
    assert hits >= 0.9 * 60 * 20


def test_odd_vectors_take_no_part_and_ties_go_to_smaller_ids(spark):
    same = [1.0, 2.0]
    rows = [(0, same), (1, None), (2, [0.0, 0.0]), (3, [None, 1.0]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0]),
            (6, []), (7, [1.0, 2.0, 3.0]), (10, [3.0, 3.0]), *((i, same) for i in range(50, 20, -1)), (0, same), (None, same)]
    df = spark.createDataFrame([(i, v, None) for i, v in rows], SCHEMA)
    found = sorted(map(tuple, nearest_neighbours(df, F.col("vec_id") < 10, k=5).collect()))
    assert found == [(0, 1, 10, 9.0), *((0, rank, rank + 19, 5.0) for rank in range(2, 6))]
    for few in (df.limit(0), df.where("vec_id BETWEEN 1 AND 6"), df.where("vec_id = 10")):
        assert nearest_neighbours(few, F.lit(True)).count() == 0


def test_recall_on_the_whole_table(spark, sf001):
    table = spark.read.parquet(f"{sf001}/embeddings.parquet").select("vec_id", "embedding")
    vectors = {i: v for i, v in table.collect()}
    rows = neighbours_of_sampled_vectors(spark, sf001).collect()
    queries = [i for i in vectors if i % 20 == 0]
    hits = sum(len({r["vec_id"] for r in rows if r["query_id"] == q} & set(exact(vectors, q))) for q in queries)
    assert hits >= 0.9 * 20 * len(queries)
