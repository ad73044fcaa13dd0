"""People who registered as members more than once."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeledger.functions.dates import mixed_date
from storeledger.operators.components import connected_components

EDITS = 2
# Names that share two traits are all compared with each other up to this number.
CROWD = 1000
_TRAITS = ("born", "phone", "postcode")


def comparable_forms(forms: DataFrame) -> DataFrame:
    """``customer_id, name, born, phone, postcode`` as they are compared: names in
    lower case with single spaces, phones as digits; empty values are null."""
    name = F.trim(F.regexp_replace(F.lower("typed_name"), " +", " "))
    return forms.select(
        "customer_id",
        F.nullif(name, F.lit("")).alias("name"),
        mixed_date("birth_date").cast("string").alias("born"),
        F.nullif(F.regexp_replace("phone", "[^0-9]", ""), F.lit("")).alias("phone"),
        F.nullif("postcode", F.lit("")).alias("postcode"),
    ).where("name IS NOT NULL")


def _own_pieces(edits: int) -> Column:
    """A name cut into ``edits + 1`` pieces, each with its number and the name's length."""
    return F.array(*[_piece(F.length("name"), i, edits + 1) for i in range(edits + 1)])


def _pieces_within(edits: int) -> Column:
    """Every piece by which a name may share with one that is as long or up to
    ``edits`` characters shorter: where it stands there, or up to ``edits`` aside."""
    shifts = range(-edits, edits + 1)
    found = [_piece(F.length("name") - d, i, edits + 1, s) for d in range(edits + 1) for i in range(edits + 1) for s in shifts]
    return F.array_distinct(F.array_compact(F.array(*found)))


def _piece(length: Column, i: int, pieces: int, shift: int = 0) -> Column:
    start, end = (F.floor(length * k / pieces).cast("int") for k in (i, i + 1))
    text = F.col("name").substr(start + shift + 1, end - start)
    inside = (start + shift >= 0) & (end + shift <= F.length("name"))
    return F.when(inside, F.concat_ws("|", length.cast("string"), F.lit(str(i)), text))


def near_names(named: DataFrame, edits: int, crowd: int) -> DataFrame:
    """Pairs ``node, root`` of members with near names under one ``key``.

    Where a key has more than ``crowd`` names, only names with a piece in common are
    compared. That loses no pair: of ``edits + 1`` pieces, as many edits leave one whole."""
    crowds = named.groupBy("key").agg(F.count("*").alias("names")).where(F.col("names") > crowd)
    marked = named.join(crowds, "key", "left")

    def side(pieces: Column, suffix: str) -> DataFrame:
        meets = F.when(F.col("names").isNull(), F.array(F.lit(""))).otherwise(pieces)
        return marked.select("key", F.explode(meets).alias("piece"), F.col("member").alias(f"member_{suffix}"), F.col("name").alias(f"name_{suffix}"))

    a, b = F.col("member_a"), F.col("member_b")
    once = F.when(F.col("piece") == "", a < b).otherwise(a != b)
    near = once & (F.levenshtein("name_a", "name_b", edits) >= 0)
    return side(_own_pieces(edits), "a").join(side(_pieces_within(edits), "b"), ["key", "piece"]).where(near).select(b.alias("node"), a.alias("root"))


def duplicate_members(forms: DataFrame, edits: int = EDITS, crowd: int = CROWD) -> DataFrame:
    """``customer_id, group_id, group_size`` of every member who matches another:
    names at most ``edits`` edits apart, and two of birth date, phone and postcode
    alike. Matches of matches belong to the same group, named by its lowest id.

    Members meet by the two traits that they share, never by name, so a common name
    is no hot key; nor is a phone that many share, since it takes a second trait.
    Where many share both, as with a made-up phone and birthday, equal names are one
    before they are compared, and names only meet by their pieces. Forms that are
    alike in all that counts are one from the start."""
    people = comparable_forms(forms)
    same = people.groupBy("name", *_TRAITS).agg(F.min("customer_id").alias("member"))
    keys = [
        F.when(F.col(a).isNotNull() & F.col(b).isNotNull(), F.concat_ws("|", F.lit(a + b), a, b))
        for a, b in combinations(_TRAITS, 2)
    ]
    keyed = same.select("member", "name", F.explode(F.array_compact(F.array(*keys))).alias("key"))
    named = keyed.groupBy("key", "name").agg(F.min("member").alias("member"))
    namesakes = keyed.join(named.withColumnRenamed("member", "root"), ["key", "name"]).where("member <> root")
    pairs = near_names(named, edits, crowd).union(namesakes.select("member", "root"))

    known = F.expr(" + ".join(f"int({t} IS NOT NULL)" for t in _TRAITS)) >= 2
    first = F.min("customer_id").over(Window.partitionBy("name", *_TRAITS))
    copies = people.where(known).select(F.col("customer_id").alias("node"), first.alias("root")).where("node <> root")
    groups = connected_components(pairs.union(copies))
    members = groups.union(groups.select("root", "root").distinct())
    sizes = groups.groupBy("root").agg((F.count("*") + 1).alias("group_size"))
    return members.join(sizes, "root").select(F.col("node").alias("customer_id"), F.col("root").alias("group_id"), "group_size")
