"""Near-duplicate documents: a Jaccard join on word shingles by an LSH forest.

Documents with the same set of shingles are one node. Each node has a MinHash
signature that is cut into labels, one per tree, and a tree is the trie of its
labels. Nodes that share a long prefix in any tree are compared first. The prefixes
are then shortened for as long as links like the weakest ones found could still be
missed, and only prefixes that bring together nodes not linked so far are looked
at again: dense groups are settled by long prefixes, loose ones by short ones.
Spark groups the nodes by prefix, so no trie is ever held in one place.

Candidates that the signatures support are gathered in groups, whose shingle sets
are then compared exactly. Links are counted, never listed, so a large group of
copies yields one row per document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.llm.groups import whole_groups
from storeledger.llm.hashing import mixed, shingles
from storeledger.llm.tables import read_table
from storeledger.operators.components import connected_components
from storeledger.session import frozen

WORDS = 5
SIMILARITY = 0.8
TREES = 20
DEPTH = 8
RECALL = 0.999
# Signatures estimate a similarity within about 0.1; candidates twice as far below
# the threshold are still compared exactly.
_ERROR = 0.1
_SLACK = 2 * _ERROR
# A large group is compared part by part; two parts are in memory at a time.
_PART_NODES = 1024
_PART_SHINGLES = 1_000_000


def prefix_length(similarity: float, trees: int = TREES, depth: int = DEPTH, recall: float = RECALL) -> int:
    """The longest prefix, of at most ``depth`` values, by which ``trees`` trees
    find a pair of this similarity with probability ``recall``; 1 if none does."""
    return next((k for k in range(depth, 1, -1) if 1 - (1 - similarity**k) ** trees >= recall), 1)


def weakest_link(nodes: int, least_agreement: float | None, similarity: float, recall: float = RECALL) -> float:
    """The similarity for which the forest must reach ``recall``, judged by the
    links found so far: ``nodes`` linked nodes whose signatures agree in a share of
    ``least_agreement`` or more.

    It is the threshold itself until so many nodes are linked that one more link,
    not seen yet, would be less than the share that may be missed."""
    if least_agreement is None or nodes * (1 - recall) < 1:
        return similarity
    return max(similarity, least_agreement - _ERROR)


@lru_cache(maxsize=4)
def _seeds(n: int) -> tuple[np.ndarray, np.ndarray]:
    seeds = mixed(np.arange(1, 2 * n + 1, dtype=np.uint64))
    return seeds[:n], seeds[n:] | np.uint64(1)


def signature(hashes: np.ndarray, size: int) -> np.ndarray:
    """``size`` MinHash values (32 bits) of a set of 64-bit hashes."""
    flip, factor = _seeds(size)
    lowest = np.full(size, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(hashes), 512):
        np.minimum(lowest, ((hashes[start : start + 512, None] ^ flip) * factor).min(axis=0), out=lowest)
    return (lowest >> np.uint64(32)).astype(np.uint32)


def _sketches(docs: DataFrame, words: int) -> DataFrame:
    """Per document: digest and size of its shingle set, and its signature, 16 bits
    of each value, tree after tree. Documents without words have no row."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                hashes = shingles(text or "", words)
                if len(hashes):
                    digest = hashlib.blake2b(hashes.tobytes(), digest_size=16).digest()
                    rows.append((doc, digest, len(hashes), signature(hashes, TREES * DEPTH).astype("<u2").tobytes()))
            types = [pa.int64(), pa.binary(), pa.int64(), pa.binary()]
            columns = zip(*rows, strict=True) if rows else [()] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["doc_id", "digest", "size", "signature"]
            )

    return docs.mapInArrow(sketch, "doc_id long, digest binary, size long, signature binary")


def _in_parts(members: DataFrame, parts: Column) -> DataFrame:
    """Each member once for every pair (``low, high``) of parts of its group
    that its own ``part`` belongs to, the parts of a group together and sorted."""
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    return (
        members.withColumn("parts", parts.cast("int"))
        .withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
        .withColumn("other", other)
        .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})
        .drop("parts", "other")
        .repartition("group", "low", "high")
        .sortWithinPartitions("group", "low", "high", "node")
    )


def _likely_links(least: float) -> object:
    """A task that links the nodes of each prefix whose signatures agree in a
    share of at least ``least``: every node with the first of its cluster, and with
    the share in which it agrees with the node that led to it."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, ["group", "low", "high"]):
            nodes = rows["node"]
            if len(nodes) < 2:
                continue
            values = np.frombuffer(b"".join(rows["signature"]), "<u2").reshape(len(nodes), -1)
            root, agreement = np.arange(len(nodes)), np.ones(len(nodes))
            free = root[1:]
            reached = [0]
            while len(free):
                if not reached:
                    reached, free = [free[0]], free[1:]
                    continue
                at = reached.pop()
                shares = (values[free] == values[at]).mean(axis=1)
                alike = shares >= least
                root[free[alike]], agreement[free[alike]] = root[at], shares[alike]
                reached += free[alike].tolist()
                free = free[~alike]
            moved = np.flatnonzero(root != np.arange(len(nodes)))
            if len(moved):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nodes[moved]), pa.array(nodes[root[moved]]), pa.array(agreement[moved])],
                    ["node", "root", "agreement"],
                )

    return links


def _new_matches(nodes: DataFrame, length: int, links: DataFrame | None) -> DataFrame:
    """``group, group_nodes, node, signature``: the nodes (``node, signature``) below
    each prefix of ``length`` values that brings together nodes which ``links`` do not."""

    def prefix(tree: Column) -> Column:
        return F.xxhash64(tree, F.substr("signature", tree * 2 * DEPTH + 1, F.lit(2 * length)))

    linked = nodes.withColumn("joined", F.col("node"))
    if links is not None:
        first = links.groupBy("node").agg(F.min("root").alias("first"))
        linked = nodes.join(first, "node", "left").withColumn("joined", F.coalesce("first", "node"))
    prefixes = F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), prefix)
    paths = linked.select("node", "joined", F.explode(prefixes).alias("group"))
    matched = (
        paths.groupBy("group")
        .agg(F.count("*").alias("group_nodes"), F.min("joined").alias("least"), F.max("joined").alias("most"))
        .where("least < most")
        .select("group", "group_nodes")
    )
    return paths.drop("joined").join(matched, "group").join(nodes, "node")


def _likely_groups(nodes: DataFrame, similarity: float, recall: float) -> DataFrame:
    """``node, root`` of the groups that the forest finds among ``nodes``
    (``node, signature``), in prefixes shortened until ``recall`` is reached."""
    length, links = DEPTH, None
    while True:
        matches = _new_matches(nodes, length, links)
        found = frozen(
            _in_parts(matches, F.ceil(F.col("group_nodes") / _PART_NODES))
            .select("group", "low", "high", "node", "signature")
            .mapInArrow(_likely_links(similarity - _SLACK), "node long, root long, agreement double")
        )
        links = found if links is None else links.union(found)
        seen = links.agg(F.count_distinct("node"), F.min("agreement")).first()
        needed = prefix_length(weakest_link(*seen, similarity, recall), recall=recall)
        if needed >= length:
            return connected_components(links.select("node", "root"))
        length = needed


def _exact_links(words: int, similarity: float) -> object:
    """A task that compares the shingle sets of each pair of parts: per node its
    number of linked documents and the first node it is connected with there."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, ["group", "low", "high"]):
            nodes, copies, part = rows["node"], rows["copies"], rows["part"]
            sets = [shingles(t, words) for t in rows["text"]]
            sizes = np.array([len(s) for s in sets])
            starts = np.cumsum(sizes) - sizes
            distinct, flat = np.unique(np.concatenate(sets), return_inverse=True)
            marked = np.zeros(len(distinct), np.uint8)
            within = rows["low"][0] == rows["high"][0]
            root, count = np.arange(len(nodes)), np.zeros(len(nodes), np.int64)
            for i, (start, size) in enumerate(zip(starts, sizes, strict=True)):
                own = flat[start : start + size]
                marked[own] = 1
                shared = np.add.reduceat(marked[flat], starts, dtype=np.int64)
                marked[own] = 0
                # shared / union >= similarity, without the rounding of a quotient
                alike = shared >= similarity * (size + sizes - shared) - 1e-9
                alike[i] = False
                if not within:
                    alike &= part != part[i]
                if alike.any():
                    count[i] = copies[alike].sum()
                    joined = np.unique(np.append(root[alike], root[i]))
                    root[np.isin(root, joined)] = joined[0]
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes), pa.array(nodes[root]), pa.array(count)], ["node", "root", "links"]
            )

    return links


def near_duplicate_classes(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = WORDS,
    similarity: float = SIMILARITY,
    recall: float = RECALL,
) -> DataFrame:
    """``doc_id, class_id, n_links`` for every row of ``docs``.

    Two documents are linked if their sets of ``words``-word shingles have a
    Jaccard similarity of at least ``similarity``; ``n_links`` counts the other
    documents that one is linked to, exact copies among them, and ``class_id``
    is the smallest id that links lead to. A text of fewer words is one shingle.
    Null, empty and blank texts have no links and are classes of their own.
    Other columns of ``docs`` are ignored; ids must be unique."""
    plain = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sketches = frozen(_sketches(plain, words))
    nodes = sketches.groupBy("digest").agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"))

    firsts = sketches.join(nodes.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
    candidates = _likely_groups(firsts.select(F.col("doc_id").alias("node"), "signature"), similarity, recall)

    members = candidates.select("node", F.col("root").alias("group")).union(
        candidates.select("root", F.col("root").alias("group")).distinct()
    )
    members = members.join(nodes, "node").join(sketches.select(F.col("doc_id").alias("node"), "size"), "node")
    sizes = members.groupBy("group").agg(F.count("*").alias("group_nodes"), F.sum("size").alias("group_shingles"))
    texts = plain.select(F.col("doc_id").alias("node"), "text")
    parts = F.ceil(F.greatest(F.col("group_nodes") / _PART_NODES, F.col("group_shingles") / _PART_SHINGLES))
    compared = frozen(
        _in_parts(members.join(sizes, "group").join(texts, "node"), parts)
        .select("group", "low", "high", "node", "part", "copies", "text")
        .mapInArrow(_exact_links(words, similarity), "node long, root long, links long")
    )
    classes = connected_components(compared.select("node", "root"))
    links = compared.groupBy("node").agg(F.sum("links").alias("links"))

    found = (
        nodes.join(classes, "node", "left")
        .join(links, "node", "left")
        .select(
            "digest",
            F.coalesce("root", "node").alias("class_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    return (
        plain.select("doc_id")
        .join(sketches.select("doc_id", "digest").join(found, "digest"), "doc_id", "left")
        .select(
            "doc_id",
            F.coalesce("class_id", "doc_id").alias("class_id"),
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        )
    )


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document and its number of links."""
    return near_duplicate_classes(read_table(spark, folder, "documents"))
