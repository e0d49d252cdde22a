"""Placement of rows in a weighted tree of regions, racks and shards.

A row descends from the root one level at a time.  At each node every child
draws ``ln(u) / weight``, where ``u`` in (0, 1) is a hash of the row's key
and the child's name, and the highest draw wins: a child gets rows in proportion
to its weight, and a draw depends on nothing but that child.  When weights
change, rows therefore only move into subtrees whose weight grew or out of
subtrees whose weight fell; a new shard put in a region of its own takes
rows only into itself.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adledger.sinks.tables import by_partition
from adledger.sources import load

ROWS_PER_BUCKET = 200_000


class Leaf(NamedTuple):
    """One shard and where it stands; ``weight`` is its share of the rows."""

    region: str
    rack: str
    shard: int
    weight: float = 1.0


def balanced_tree(shards: int, racks_per_region: int = 2, shards_per_rack: int = 2) -> list[Leaf]:
    """Equal shards 0 to ``shards - 1``, filling one rack after another."""
    per_region = racks_per_region * shards_per_rack
    return [Leaf(f"region{i // per_region}", f"rack{i % per_region // shards_per_rack}", i) for i in range(shards)]


def _levels(leaves: Sequence[Leaf]) -> list[dict[str, dict[str, float]]]:
    """Per level, each node's children with their total weight."""
    levels: list[dict[str, dict[str, float]]] = [{}, {}, {}]
    for leaf in leaves:
        if leaf.weight <= 0:
            continue
        nodes = ["", leaf.region, f"{leaf.region}/{leaf.rack}", f"{leaf.region}/{leaf.rack}/{leaf.shard}"]
        for level, (parent, child) in enumerate(zip(nodes, nodes[1:])):
            children = levels[level].setdefault(parent, {})
            children[child] = children.get(child, 0.0) + leaf.weight
    return levels


def shard_of(key: Column, leaves: Sequence[Leaf]) -> Column:
    """The shard number of each row.  Rows with a null key share one shard."""

    def draw(child: Column) -> Column:
        u = (F.shiftrightunsigned(F.xxhash64(child["node"], key), 11) + F.lit(0.5)) / F.lit(float(2**53))
        return F.struct((F.log(u) / child["weight"]).alias("draw"), child["node"].alias("node"))

    node = F.lit("")
    for level in _levels(leaves):
        children = F.create_map(*[
            part for parent, weights in level.items()
            for part in (F.lit(parent), F.array(*[
                F.struct(F.lit(name).alias("node"), F.lit(weight).alias("weight")) for name, weight in weights.items()]))
        ])
        node = F.array_max(F.transform(F.element_at(children, node), draw))["node"]
    return F.element_at(F.split(node, "/"), -1).cast("int")


def with_slots(placed: DataFrame, key: str, *tie_breakers: str) -> DataFrame:
    """Add ``slot``, a gapless position from 0 within each shard.

    Rows are numbered inside hash buckets of about ``ROWS_PER_BUCKET`` rows
    and each bucket starts where the one before it ends, so no task sorts a
    whole shard.
    """
    buckets = -(-placed.count() // ROWS_PER_BUCKET) or 1
    rows = placed.withColumn("_bucket", F.pmod(F.xxhash64(F.lit("slot"), key), F.lit(buckets)))
    before = Window.partitionBy("shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("shard", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
              .select("shard", "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    within = Window.partitionBy("shard", "_bucket").orderBy(key, *tie_breakers)
    numbered = rows.withColumn("_row", F.row_number().over(within))
    return (numbered.join(starts, ["shard", "_bucket"])
            .withColumn("slot", F.col("_start") + F.col("_row") - 1).drop("_bucket", "_start", "_row"))


def place_documents(docs: DataFrame, leaves: Sequence[Leaf], grown: Sequence[Leaf] | None = None) -> DataFrame:
    """Shard and slot of every document.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1, a null text having none),
    ``text_crc32``, ``shard``, ``slot`` and, with a ``grown`` tree, the
    shard that tree gives (``grown_shard``).  The id alone decides, so equal ids, null among them,
    share a shard.  Other columns are not carried along.
    """
    text = F.coalesce("text", F.lit(""))
    placed = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        shard_of(F.col("doc_id"), leaves).alias("shard"),
        (shard_of(F.col("doc_id"), grown) if grown else F.lit(None).cast("int")).alias("grown_shard"),
    )
    return with_slots(placed, "doc_id", "text_crc32", "size")


def write_shards(docs: DataFrame, leaves: Sequence[Leaf], path: str) -> None:
    """Write ``docs`` with all columns into one folder ``shard=N`` per shard."""
    rows = docs.drop("shard").withColumn("shard", shard_of(F.col("doc_id"), leaves))
    by_partition(rows, "shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents over eight equal shards, and where a ninth would take them."""
    placed = place_documents(load(spark, data_dir, "documents"), balanced_tree(8), balanced_tree(9))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
