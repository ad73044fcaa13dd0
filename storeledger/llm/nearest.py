"""Nearest neighbours by largest inner product, on shifted space-filling curves.

Vectors are projected to a few dimensions in several ways, each shifted by a
random offset, and ordered along a Hilbert curve. The vectors near a query on any
curve are its candidates, which are ranked by their exact inner product. How many
curves and how wide a window are needed is measured on a few sampled queries:
vectors with structure need narrow windows, vectors without any need wide ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeledger.llm.groups import whole_groups
from storeledger.llm.tables import read_table
from storeledger.session import frozen

NEIGHBOURS = 20
CURVES = 4
RECALL = 0.97
#: Queries whose exact neighbours set the window width.
SAMPLE_QUERIES = 64
_PROJECTED, _BITS = 8, 7
# Vectors that a query meets at a time; a wide window is several blocks.
_LEAST_BLOCK, _MOST_BLOCK = 1024, 16384
# Queries that a block meets at a time, however many windows reach it.
_QUERIES = 1024


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """The place on a Hilbert curve of each row of ``points`` (n x dims integers
    of ``bits`` bits): the curve's turns are undone from the highest bit down,
    and the Gray code that is left gives the place."""
    x = points.T.astype(np.int64)
    dims = len(x)
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i in range(dims):
            turned = (x[i] >> bit & 1).astype(bool)
            swap = np.where(turned, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(turned, low, swap)
            x[i] ^= swap
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    parity = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        parity ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= parity
    keys = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(dims):
            keys = keys << 1 | (x[i] >> bit & 1)
    return keys


def _matrix(vectors: list) -> np.ndarray:
    return np.array(list(vectors), dtype=np.float64)


def _curve_places(vectors: DataFrame, dims: int, curves: int) -> DataFrame:
    """``curve, vec_id, place``: each vector's rank on each curve, from 0."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = np.random.default_rng(11)
        maps = [(np.linalg.qr(random.normal(size=(dims, dims)))[0][:, :_PROJECTED], random.random()) for _ in range(curves)]
        for batch in (b for b in batches if b.num_rows):
            x = _matrix(batch.column("vector").to_pylist())
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            for curve, (projection, shift) in enumerate(maps):
                # A projected unit vector lies within a few 1 / sqrt(dims) of 0.
                at = (x @ projection * dims**0.5 + 3 + shift) / 7
                grid = np.clip(at * (1 << _BITS), 0, (1 << _BITS) - 1).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(x), curve, np.int32)), pa.array(hilbert_keys(grid, _BITS)), batch.column("vec_id")],
                    ["curve", "key", "vec_id"],
                )

    ordered = frozen(
        vectors.mapInArrow(keys, "curve int, key long, vec_id long")
        .repartitionByRange("curve", "key", "vec_id")
        .sortWithinPartitions("curve", "key", "vec_id")
        .select("curve", "vec_id", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row"))
    )
    earlier = Window.partitionBy("curve").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        ordered.groupBy("curve", "part")
        .agg(F.count("*").alias("rows"), F.min("row").alias("first_row"))
        .select("curve", "part", "first_row", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"))
    )
    return ordered.join(parts, ["curve", "part"]).select(
        "curve", "vec_id", (F.col("before") + F.col("row") - F.col("first_row")).alias("place")
    )


def _best(ids: np.ndarray, x: np.ndarray, query_id: int, query: np.ndarray, rough: np.ndarray, k: int) -> tuple:
    """Ids and exact scores of a query's ``k`` best vectors, ties to smaller
    ids. ``rough`` are the same scores up to rounding."""
    if len(ids) > k + 1:
        least = np.partition(rough, len(rough) - k - 1)[len(rough) - k - 1]
        near = np.flatnonzero(rough >= least - 1e-9 * max(1.0, abs(least)))
    else:
        near = np.arange(len(ids))
    near = near[ids[near] != query_id]
    scores = np.einsum("ij,j->i", x[near], query)
    best = np.lexsort((ids[near], -scores))[:k]
    return ids[near][best], scores[best]


def _search(rows: DataFrame, k: int) -> DataFrame:
    """``query_id, vec_id, score`` of the best ``k`` vectors of each query in
    each group of ``rows`` (group, part, vec_id, vector). Part 0 holds the group's
    vectors; the others hold its queries and are in memory one after another."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, ids, x = None, None, None
        for part in whole_groups(batches, ["group", "part"]):
            if part["part"][0] == 0:
                group, ids, x = part["group"][0], part["vec_id"], _matrix(part["vector"])
                continue
            if part["group"][0] != group:
                continue
            queries, q = part["vec_id"], _matrix(part["vector"])
            for start in range(0, len(q), 256):
                rough = q[start : start + 256] @ x.T
                found = [
                    _best(ids, x, queries[start + i], q[start + i], scores, k) for i, scores in enumerate(rough)
                ]
                counts = [len(f[0]) for f in found]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(queries[start : start + 256], counts)),
                        pa.array(np.concatenate([f[0] for f in found])),
                        pa.array(np.concatenate([f[1] for f in found])),
                    ],
                    ["query_id", "vec_id", "score"],
                )

    return (
        rows.select("group", F.col("part").cast("long").alias("part"), "vec_id", "vector")
        .repartition("group")
        .sortWithinPartitions("group", "part")
        .mapInArrow(search, "query_id long, vec_id long, score double")
    )


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _window(vectors: DataFrame, places: DataFrame, queries: DataFrame, curves: int, k: int, recall: float) -> tuple:
    """Number of curves and half width of the window that cost least and still
    find a share ``recall`` of the exact neighbours of some sampled queries."""
    sample = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_QUERIES)
    # The few sampled queries go to every block of vectors once.
    count = vectors.count()
    blocks = max(1, -(-count // _MOST_BLOCK))
    spread = sample.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).withColumn("part", F.lit(1))
    dealt = vectors.withColumns({"group": F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"), "part": F.lit(0)})
    truth = frozen(_ranked(_search(dealt.unionByName(spread), k), k))
    at = places.select("curve", F.col("vec_id").alias("query_id"), F.col("place").alias("query_place"))
    apart = (
        truth.join(places, "vec_id")
        .join(at, ["curve", "query_id"])
        .select("query_id", "vec_id", "curve", F.abs(F.col("place") - F.col("query_place")).alias("apart"))
        .groupBy("query_id", "vec_id")
        .pivot("curve", list(range(curves)))
        .agg(F.min("apart"))
        .drop("query_id", "vec_id")
        .collect()  # at most SAMPLE_QUERIES * k rows
    )
    if not apart:
        return 1, 0, count
    nearest = np.minimum.accumulate(np.array([list(row) for row in apart]), axis=1)
    widths = [int(np.sort(nearest[:, c])[max(0, int(np.ceil(recall * len(nearest))) - 1)]) for c in range(curves)]
    used = min(range(curves), key=lambda c: (c + 1) * min(2 * widths[c], count)) + 1
    return used, widths[used - 1], count


def nearest_neighbours(
    embeddings: DataFrame,
    is_query: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = NEIGHBOURS,
    curves: int = CURVES,
    recall: float = RECALL,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row where ``is_query`` holds
    the ``k`` other rows with the largest inner product, nearest first, ties to
    the smaller id; fewer where fewer are found.

    Vectors that are null or zero, or have null or non-finite components, take no
    part, nor do those of another length than most. Of repeated ids one row is
    used. Other columns are ignored. Blocks hold equal numbers of vectors however
    many are alike."""
    valid = embeddings.select(
        F.col(id_col).cast("long").alias("vec_id"),
        F.col(vector_col).cast("array<double>").alias("vector"),
        is_query.alias("is_query"),
    ).where(
        F.col("vec_id").isNotNull()
        & F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
        & F.exists("vector", lambda v: v != 0)
    )
    usual = valid.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if usual is None:
        return valid.select(
            F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id", F.lit(0.0).alias("score")
        ).where(F.lit(False))
    valid = frozen(valid.where(F.size("vector") == usual["n"]).dropDuplicates(["vec_id"]))
    vectors, queries = valid.select("vec_id", "vector"), valid.where("is_query").select("vec_id", "vector")

    places = frozen(_curve_places(vectors, usual["n"], curves))
    used, width, count = _window(vectors, places, queries, curves, k, recall)
    size = min(max(width, _LEAST_BLOCK), _MOST_BLOCK)
    last = (count - 1) // size

    def group(block: Column) -> Column:
        return F.col("curve") * F.lit(last + 1) + block

    used_places = places.where(F.col("curve") < used)
    placed = used_places.join(vectors, "vec_id").select(
        group(F.floor(F.col("place") / size)).alias("group"), F.lit(0).alias("part"), "vec_id", "vector"
    )
    first_block = F.greatest(F.floor((F.col("place") - width) / size), F.lit(0))
    last_block = F.least(F.floor((F.col("place") + width) / size), F.lit(last))
    asked = (
        used_places.join(queries, "vec_id")
        .withColumn("block", F.explode(F.sequence(first_block, last_block)))
        .select(group(F.col("block")).alias("group"), (F.floor(F.col("place") / _QUERIES) + 1).alias("part"), "vec_id", "vector")
    )
    return _ranked(_search(placed.unionByName(asked), k), k)


def neighbours_of_sampled_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth id, among all vectors."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
