"""The tab-separated export keeps every text value as it is."""

import datetime as dt

from adledger.plans.export import export_and_reload
from adledger.plans.snapchat import DAILY_COLUMNS, snapchat_daily


def test_awkward_texts_return_unchanged(spark, sf001, tmp_path):
    schema = snapchat_daily(spark, sf001).schema
    # Made-up names with signs that end fields and lines.
    names = ["  lead trail ", "", None, "tab\there", "two\nlines\r", "back\\slash", "\\N", "\\t", "\\\\", "\\\t", '"quoted"', "ünï"]
    blank = {f.name: None for f in schema}
    rows = [blank | {"day": dt.date(2024, 3, 1), "campaign_id": str(i), "name": n, "status": n, "spend": 0.1 + i} for i, n in enumerate(names)]
    kinds = {f.name: f.dataType.typeName() for f in schema}
    if kinds["spend"] == "decimal":
        import decimal
        rows = [r | {"spend": decimal.Decimal(str(r["spend"]))} for r in rows]
    daily = spark.createDataFrame([tuple(r[f.name] for f in schema) for r in rows], schema).select(*DAILY_COLUMNS)
    back = export_and_reload(spark, daily, str(tmp_path / "text"))
    assert sorted(map(str, back.collect())) == sorted(map(str, daily.collect()))
