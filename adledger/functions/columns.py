"""Scalar column functions for report normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "MICROS_PER_DAY",
    "MICROS_PER_UNIT",
    "parse_report_date",
    "parse_iso_date",
    "utc_date",
    "micros_to_currency",
    "country_from_name",
    "platform_from_name",
    "name_tokens",
    "platform_label",
    "PLATFORM_CODES",
    "UNKNOWN_PLATFORM_CODE",
    "platform_code",
    "platform_from_code",
    "country_alias",
    "retargeting_flag",
    "last_action_value",
    "guarded_ratio",
    "ecpm",
    "cost_per_unit",
    "strip_dashes",
    "to_decimal",
    "to_bigint",
    "day_start_utc",
]

MICROS_PER_UNIT = 1_000_000
MICROS_PER_DAY = 86_400_000_000


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_report_date(col) -> Column:
    """Day of a free-form report date: ``yyyy-MM-dd``, ``yyyy/M/d``, ``yyyyMMdd``
    or any timestamp text.  Text that is none of these (``n/a``, ``Total``)
    gives NULL instead of failing the job."""
    c = F.trim(_c(col))
    return F.coalesce(
        F.try_to_date(c, "yyyy-MM-dd"),
        F.try_to_date(c, "yyyy/M/d"),
        F.try_to_date(c, "yyyyMMdd"),
        F.to_date(F.try_to_timestamp(c)),
    )


def parse_iso_date(col) -> Column:
    """Strict ``yyyy-MM-dd`` day, NULL otherwise."""
    return F.try_to_date(_c(col), "yyyy-MM-dd")


def utc_date(col) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_c(col))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def micros_to_currency(col, scale: int = 6) -> Column:
    """Micros (1/1,000,000 of the currency unit) as an exact decimal amount."""
    return (_c(col).cast("decimal(38,0)") / F.lit(MICROS_PER_UNIT)).cast(f"decimal(19,{scale})")


def country_from_name(col, sep: str = "-", index: int = 2, unknown: str = "UNKNOWN") -> Column:
    """Country token of a campaign name (zero-based token ``index`` after
    splitting on ``sep``); ``unknown`` when the name has too few tokens."""
    return F.coalesce(F.get(F.split(_c(col), sep), index), F.lit(unknown))


def platform_from_name(col) -> Column:
    """Platform from the second ``_`` token of a campaign name:
    ``ANDR`` gives android, ``IOS`` ios (any case), anything else other."""
    token = F.upper(F.get(F.split(_c(col), "_"), 1))
    return (
        F.when(token == "ANDR", F.lit("android"))
        .when(token == "IOS", F.lit("ios"))
        .otherwise(F.lit("other"))
    )


def name_tokens(col, min_tokens: int = 5, unknown: str = "UNKNOWN") -> dict[str, Column]:
    """Dimensions encoded in a ``prefix_os_country_account_code`` campaign name.

    Returns os (upper-cased), country, account_code and your_code from tokens
    2 to 5.  A name with fewer than ``min_tokens`` tokens, or no name,
    yields ``unknown`` for all four, so a short name never mislabels one."""
    parts = F.split(_c(col), "_")
    ok = F.coalesce(F.size(parts) >= min_tokens, F.lit(False))

    def pick(i: int, upper: bool = False) -> Column:
        v = F.get(parts, i)
        v = F.upper(v) if upper else v
        return F.when(ok, v).otherwise(F.lit(unknown))

    return {"os": pick(1, True), "country": pick(2), "account_code": pick(3), "your_code": pick(4)}


def platform_label(col, match: str = "android", label: str = "Android", fallback: str = "iOS") -> Column:
    """Display label of the unified fact: ``Android`` for android, the
    fallback label for every other value including NULL."""
    return F.when(F.coalesce(_c(col) == F.lit(match), F.lit(False)), F.lit(label)).otherwise(F.lit(fallback))


# Numeric platform codes of stored report tables: android is 0; a platform
# the map does not name, or none, is stored as 3 (unknown).
PLATFORM_CODES = {"android": 0}
UNKNOWN_PLATFORM_CODE = 3


def platform_code(col, codes: dict[str, int] | None = None, unknown: int = UNKNOWN_PLATFORM_CODE) -> Column:
    """Stored code of a platform name, matched ignoring case and outer
    spaces; names missing from ``codes`` and NULL give ``unknown``."""
    name = F.lower(F.trim(_c(col)))
    out = None
    for key, code in (codes or PLATFORM_CODES).items():
        cond = name == F.lit(key.lower())
        out = F.when(cond, F.lit(code)) if out is None else out.when(cond, F.lit(code))
    return (out.otherwise(F.lit(unknown)) if out is not None else F.lit(unknown)).cast("int")


def platform_from_code(col, codes: dict[str, int] | None = None) -> Column:
    """Platform name of a stored code, the inverse of ``platform_code``;
    a code the map does not name gives NULL."""
    c = _c(col)
    out = None
    for key, code in (codes or PLATFORM_CODES).items():
        cond = c == F.lit(code)
        out = F.when(cond, F.lit(key)) if out is None else out.when(cond, F.lit(key))
    return out if out is not None else F.lit(None).cast("string")


def country_alias(col) -> Column:
    """``UK`` (any case) is written ``GB``; other codes are kept as they are."""
    c = _c(col)
    return F.when(F.upper(c) == F.lit("UK"), F.lit("GB")).otherwise(c)


def retargeting_flag(col) -> Column:
    """True when a campaign name mentions retargeting, ignoring case; NULL is false."""
    return F.coalesce(F.lower(_c(col)).contains("retargeting"), F.lit(False))


def last_action_value(actions, action_type: str) -> Column:
    """Value of the last entry of ``action_type`` in a list of
    ``{action_type, value}`` structs as a bigint, 0 when absent.

    Repeated types are not summed: the last entry is the one that counts."""
    matches = F.filter(_c(actions), lambda a: a["action_type"] == F.lit(action_type))
    value = F.try_element_at(matches, F.lit(-1))["value"]
    return F.coalesce(to_bigint(value), F.lit(0).cast("bigint"))


def to_bigint(col) -> Column:
    """Whole number from text, tolerating a decimal point (``'12.0'``);
    NULL for text that is not a number, such as ``' --'``."""
    c = F.trim(_c(col))
    return F.coalesce(c.try_cast("bigint"), c.try_cast("decimal(38,6)").try_cast("bigint"))


def to_decimal(col, precision: int = 19, scale: int = 6) -> Column:
    """Decimal from text; NULL for text that is not a number."""
    return F.trim(_c(col)).try_cast(f"decimal({precision},{scale})")


def guarded_ratio(num, den, zero=0.0) -> Column:
    """``num / den`` as a double, ``zero`` when the divisor is 0 or NULL."""
    n, d = _c(num).cast("double"), _c(den).cast("double")
    return F.when(F.coalesce(d == 0, F.lit(True)), F.lit(zero)).otherwise(n / d)


def ecpm(micros, impressions) -> Column:
    """Cost per thousand impressions from micros: ``micros / impressions / 1000``."""
    return guarded_ratio(micros, impressions) / F.lit(1000.0)


def cost_per_unit(micros, units) -> Column:
    """Currency spent per unit (swipe, install) from micros; 0 without units."""
    return guarded_ratio(_c(micros).cast("double") / F.lit(float(MICROS_PER_UNIT)), units)


def strip_dashes(col) -> Column:
    """Account ids compare without dashes: ``123-456-7890`` is ``1234567890``."""
    return F.translate(_c(col).cast("string"), "-", "")


def day_start_utc(day, zone) -> Column:
    """The instant of local midnight of ``day`` in the IANA ``zone``."""
    d = _c(day)
    return F.make_timestamp(F.year(d), F.month(d), F.dayofmonth(d), F.lit(0), F.lit(0), F.lit(0), _c(zone))
