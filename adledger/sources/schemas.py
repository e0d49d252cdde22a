"""Declared schemas of the raw report formats.

Numbers that vendors send as text stay text here and are cast by the jobs,
because a reader that binds ``"5.00"`` to a long silently yields NULL.
"""

from __future__ import annotations

from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType


def _s(*names: str) -> list[StructField]:
    return [StructField(n, StringType(), True) for n in names]


ACTION = StructType(_s("action_type", "value"))

# One Facebook insight record (ad x country x day) as the insights API returns it.
FACEBOOK_INSIGHT = StructType(
    _s("account_id", "account_name", "campaign_id", "campaign_name", "adset_id", "adset_name", "ad_id", "ad_name",
       "date_start", "date_stop", "country", "spend", "impressions", "reach")
    + [StructField("actions", ArrayType(ACTION), True), StructField("unique_actions", ArrayType(ACTION), True)]
)

SNAPCHAT_CAMPAIGN = StructType(
    _s("id", "ad_account_id", "name", "status", "objective", "start_time", "created_at", "updated_at")
    + [StructField("measurement_spec", StructType(_s("android_app_url", "ios_app_id")), True)]
)

# A campaign listing response: {"campaigns": [{"campaign": {...}}, ...]}.
SNAPCHAT_CAMPAIGNS_RESPONSE = StructType([
    StructField("campaigns", ArrayType(StructType([StructField("campaign", SNAPCHAT_CAMPAIGN, True)])), True),
])

SNAPCHAT_STATS = StructType([StructField(n, LongType(), True)
                             for n in ("impressions", "swipes", "spend", "total_installs")])
SNAPCHAT_BUCKET = StructType(_s("start_time", "end_time") + [StructField("stats", SNAPCHAT_STATS, True)])
SNAPCHAT_TIMESERIES = StructType([
    StructField("timeseries_stat", StructType(
        _s("id", "granularity") + [StructField("timeseries", ArrayType(SNAPCHAT_BUCKET), True)]), True),
])

# A stats response as landed: the request's campaign and bounds travel with it,
# because the vendor's payload does not repeat them.
SNAPCHAT_STATS_RESPONSE = StructType(
    _s("campaign_id", "start_time", "end_time", "request_status", "error_code", "debug_message")
    + [StructField("timeseries_stats", ArrayType(SNAPCHAT_TIMESERIES), True)]
)

# Tracker CSV headers -> landed column names.
TRACKER_AD_HEADERS = {
    "Install Time": "install_time",
    "Media Source": "media_source",
    "Campaign": "campaign",
    "Campaign ID": "campaign_id",
    "Adset": "adset",
    "Adset ID": "adset_id",
    "Ad": "ad",
    "Ad ID": "ad_id",
    "Channel": "channel",
    "Installs": "installs",
    "Retention Day 1": "retention_day_1",
    "Unique Users - af_custom_event_linkd_connect": "uu_linkd_connect",
    "Event Counter - af_custom_event_linkd_connect": "ec_linkd_connect",
    "Unique Users - af_complete_registration": "uu_complete_registration",
    "Event Counter - af_complete_registration": "ec_complete_registration",
    "Unique Users - af_purchase": "uu_purchase",
    "Event Counter - af_purchase": "ec_purchase",
    "Revenue": "revenue",
}

TRACKER_RETENTION_HEADERS = {
    "Install Time": "install_time",
    "Media Source": "media_source",
    "Partner": "partner",
    "Campaign": "campaign",
    "GEO": "geo",
    "Installs": "installs",
    "Unique Users - af_complete_registration": "uu_complete_registration",
    "Event Counter - af_complete_registration": "ec_complete_registration",
    "Retention Day 1": "retention_day_1",
    "Retention Day 7": "retention_day_7",
    "Retention Day 14": "retention_day_14",
    "Retention Day 30": "retention_day_30",
}

COUNT_COLUMNS = {
    "installs", "retention_day_1", "retention_day_7", "retention_day_14", "retention_day_30", "uu_linkd_connect",
    "ec_linkd_connect", "uu_complete_registration", "ec_complete_registration", "uu_purchase", "ec_purchase",
}
