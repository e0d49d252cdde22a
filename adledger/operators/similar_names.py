"""Similarity join of names by edit distance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHARE = 5  # names match if at most one character in five differs


def comparable(name: Column) -> Column:
    """Lower case, without white space at either end."""
    return F.regexp_replace(F.lower(name), r"^\s+|\s+$", "")


def _pieces(length: Column) -> Column:
    """Pieces that an indexed name is cut into: one more than the edits that any match can
    have (its partner is a quarter longer at most), so one piece at least stays whole."""
    return F.floor(length / (SHARE - 1)).cast("int") + 1


def _start(piece: Column, length: Column) -> Column:
    return F.floor(piece * length / _pieces(length)).cast("int")


def similar_names(names: DataFrame, known: DataFrame) -> DataFrame:
    """Pairs of ``name`` and ``known_name`` with their ``distance``: the least
    number of characters to insert, delete or replace, at most a fifth of the longer name.

    ``names`` has a column ``name``, ``known`` a column ``known_name``; both are compared
    as they are, each distinct one once.  Every known name is indexed under its pieces.  A match
    holds one of them unchanged and, as edits before and after it move it, close to
    its old place; only names that share such a piece are compared in full.
    """
    index = known.select("known_name").where(F.col("known_name").isNotNull()).distinct().withColumn("length", F.char_length("known_name"))
    index = index.withColumn("piece", F.explode(F.sequence(F.lit(0), _pieces(F.col("length")) - 1)))
    start, end = _start(F.col("piece"), F.col("length")), _start(F.col("piece") + 1, F.col("length"))
    index = index.select("known_name", "length", "piece", F.substring("known_name", start + 1, end - start).alias("text"))

    own = F.char_length("name")
    lengths = F.sequence(F.ceil(own * (SHARE - 1) / SHARE).cast("int"), F.floor(own * SHARE / (SHARE - 1)).cast("int"))
    probes = names.select("name").where(F.col("name").isNotNull()).distinct().withColumn("length", F.explode(lengths))
    probes = probes.withColumn("piece", F.explode(F.sequence(F.lit(0), _pieces(F.col("length")) - 1)))
    probes = probes.withColumns({"start": start, "size": end - start, "after": _pieces(F.col("length")) - 1 - F.col("piece"),
                                 "longer": own - F.col("length")})
    first = F.greatest(F.lit(0), F.col("start") - F.col("piece"), F.col("start") + F.col("longer") - F.col("after"))
    last = F.least(own - F.col("size"), F.col("start") + F.col("piece"), F.col("start") + F.col("longer") + F.col("after"))
    probes = probes.withColumns({"first": first, "last": last}).where(F.col("first") <= F.col("last"))
    probes = probes.withColumn("at", F.explode(F.sequence("first", "last"))).select(
        "name", "length", "piece", F.substring("name", F.col("at") + 1, F.col("size")).alias("text"))

    pairs = probes.join(index, ["length", "piece", "text"]).select("name", "known_name").distinct()
    longest = F.greatest(F.char_length("name"), F.char_length("known_name"))
    return pairs.withColumn("distance", F.levenshtein("name", "known_name")).where(F.col("distance") * SHARE <= longest)
