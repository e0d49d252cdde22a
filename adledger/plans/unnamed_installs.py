"""Likely campaigns of attributed installs that came without a campaign id.

Such installs match no spend and vanish from the cross-network fact.  Their campaign
name is often there, sometimes misspelt, and leads to the campaign.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.operators.similar_names import comparable, similar_names
from adledger.plans.attribution import load_attribution_ads
from adledger.plans.facebook import facebook_daily
from adledger.plans.google import google_cost_daily


def match_campaigns(attribution: DataFrame, known: DataFrame) -> DataFrame:
    """Per campaign name without an id: its installs, the distance to the closest
    known names, the number of campaigns that carry them and the first of these.

    ``known`` has ``campaign_id`` and ``campaign_name``.  Names are compared without case and outer white space.
    Without a match, distance and campaign are null."""
    named = attribution.where(F.col("campaign_id").isNull() & F.col("campaign_name").isNotNull())
    unnamed = named.groupBy("campaign_name").agg(F.coalesce(F.sum("installs"), F.lit(0)).alias("installs")).withColumn(
        "name", comparable(F.col("campaign_name")))
    campaigns = known.where(F.col("campaign_id").isNotNull() & F.col("campaign_name").isNotNull()).select(
        "campaign_id", comparable(F.col("campaign_name")).alias("known_name")).distinct()
    found = similar_names(unnamed, campaigns)
    closest = found.join(found.groupBy("name").agg(F.min("distance").alias("distance")), ["name", "distance"]).join(campaigns, "known_name")
    chosen = closest.groupBy("name", "distance").agg(
        F.min("campaign_id").alias("campaign_id"), F.count_distinct("campaign_id").alias("candidates"))
    return unnamed.join(chosen, "name", "left").select(
        "campaign_name", "installs", "campaign_id", "distance", F.coalesce("candidates", F.lit(0)).alias("candidates"))


def unnamed_install_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    attribution = load_attribution_ads(spark, data_dir)
    columns = ["campaign_id", "campaign_name"]
    known = (google_cost_daily(spark, data_dir).select(*columns).unionByName(facebook_daily(spark, data_dir).select(*columns))
             .unionByName(attribution.select(*columns)))
    return match_campaigns(attribution, known)
