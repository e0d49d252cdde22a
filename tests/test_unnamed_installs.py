"""The name index against a comparison of all pairs."""

import random

from pyspark.sql import functions as F

from adledger.operators.similar_names import comparable, similar_names
from adledger.plans.attribution import load_attribution_ads
from adledger.plans.facebook import facebook_daily
from adledger.plans.unnamed_installs import match_campaigns, unnamed_install_matches


def all_pairs(names, known):
    distance = F.levenshtein("name", "known_name")
    longest = F.greatest(F.char_length("name"), F.char_length("known_name"))
    return names.distinct().crossJoin(known.distinct()).withColumn("distance", distance).where(distance * 5 <= longest)


def changed(rng, name):
    for _ in range(rng.randint(0, len(name) // 4 + 1)):
        at = rng.randint(0, len(name))
        name = name[:at] + rng.choice(["", "a", "é", "😀", "_"]) + name[at + rng.randint(0, 1):]
    return name


def test_index_finds_every_pair(spark):
    rng = random.Random(3)
    known = ["".join(rng.choices("ab_é😀", k=rng.randint(0, 30))) for _ in range(150)]
    names = [changed(rng, name) for name in known for _ in range(2)]
    a = spark.createDataFrame([(n,) for n in [*names, None]], "name string")
    b = spark.createDataFrame([(n,) for n in [*known, None]], "known_name string")
    found, expected = (sorted(map(tuple, f(a, b).collect())) for f in (similar_names, all_pairs))
    assert found == expected and len(found) > 200


def test_closest_campaign(spark):
    schema = "campaign_id string, campaign_name string, installs long"
    ads = spark.createDataFrame([(None, " Summer_Sale", 3), (None, " Summer_Sale", None), (None, "summer_sal", 1), (None, "else", 2),
                                 (None, None, 9), ("c1", "summer_sale", 5)], schema)
    known = ads.select("campaign_id", "campaign_name").unionByName(spark.createDataFrame([("b2", "SUMMER_SALE"), ("a3", "summer_sane")], "campaign_id string, campaign_name string"))
    assert sorted(map(tuple, match_campaigns(ads, known).collect())) == [
        (" Summer_Sale", 3, "b2", 0, 2), ("else", 2, None, None, 0), ("summer_sal", 1, "b2", 1, 2)]


def test_odd_rows_equal_all_pairs(spark, odd):
    ads = load_attribution_ads(spark, odd)
    names = ads.where("campaign_id is null and campaign_name is not null").select(comparable(F.col("campaign_name")).alias("name"))
    known = facebook_daily(spark, odd).select(comparable(F.col("campaign_name")).alias("known_name"))
    found, expected = (sorted(map(tuple, f(names, known).collect())) for f in (similar_names, all_pairs))
    assert found == expected
    rows = unnamed_install_matches(spark, odd).collect()
    assert len(rows) == ads.where("campaign_id is null and campaign_name is not null").select("campaign_name").distinct().count() > 0
