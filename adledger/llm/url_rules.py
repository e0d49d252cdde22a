"""Allow and block rules for URLs, found through an index of literal tokens.

A rule names a host and the start of a path; it fits that host and its
subdomains, and the longest fitting rule decides.  Running every rule's
regular expression on every URL does not scale with long rule lists, so each
rule is filed under the one of its literal tokens that the fewest URLs
contain.  A URL looks up its own tokens and runs only the rules found there.
Both steps are joins: Spark broadcasts the index while it is small.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_VERDICT = "allow"


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null or without ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", group), F.lit(""))
    return lower_ascii(part(1)), part(2)


def _tokens(text: Column) -> Column:
    return F.split(text, r"[^\p{L}\p{N}]+")


def _quoted(text: Column) -> Column:
    return F.regexp_replace(text, r"([^\p{L}\p{N}])", r"\\$1")


def compiled_rules(rules: DataFrame) -> DataFrame:
    """``rule``, ``verdict``, ``pattern`` and literal ``tokens`` of each rule.

    The last token of a path is left out: the URL may continue it.  A rule
    without any token is filed under the empty one, which every URL has.
    """
    host, path = lower_ascii(F.coalesce("host", F.lit(""))), F.coalesce("path", F.lit(""))
    path_tokens = _tokens(path)
    whole = F.concat(_tokens(host), F.slice(path_tokens, 1, F.greatest(F.size(path_tokens) - 1, F.lit(0))))
    tokens = F.array_distinct(F.filter(whole, lambda t: t != ""))
    return rules.select(
        F.concat(host, path).alias("rule"), "verdict",
        F.concat(F.when(host == "", F.lit("^[^/]*")).otherwise(F.concat(F.lit(r"^([^/]*\.)?"), _quoted(host))),
                 F.when(path == "", F.lit("(/|$)")).otherwise(_quoted(path))).alias("pattern"),
        F.when(F.size(tokens) == 0, F.array(F.lit(""))).otherwise(tokens).alias("tokens"),
    ).distinct()


def rule_index(rules: DataFrame, urls: DataFrame) -> DataFrame:
    """Each rule under its token that occurs in the fewest rows of ``urls``
    (``host``, ``path``, ``token``)."""
    spread = rules.withColumn("token", F.explode("tokens"))
    seen = (urls.join(spread.select("token").distinct(), "token", "left_semi")
            .groupBy("token").agg(F.count(F.lit(1)).alias("n")))
    return (spread.join(seen, "token", "left").groupBy("rule", "verdict", "pattern")
            .agg(F.min_by("token", F.struct(F.coalesce("n", F.lit(0)), "token")).alias("token")))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = DEFAULT_VERDICT) -> DataFrame:
    """The verdict on every page's URL.

    ``rules`` has ``host`` (empty for any), ``path`` and ``verdict``.  Returns one row per
    row of ``pages``: ``page_id``, ``host``, ``path``, ``rule`` (null if none
    fits) and ``verdict`` (``default`` if none fits).  Of equally long rules, a
    blocking one decides.  Other columns are not carried along.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    tokens = F.array_distinct(F.concat(_tokens(F.concat("host", "path")), F.array(F.lit(""))))
    urls = parts.where("host != ''").select("host", "path").distinct().withColumn("token", F.explode(tokens))
    index = rule_index(compiled_rules(rules), urls)
    fitting = urls.join(index, "token").where(F.expr("concat(host, path) rlike pattern"))
    best = F.max_by(F.struct("rule", "verdict"), F.struct(F.length("rule"), F.col("verdict") != default, "rule"))
    judged = fitting.groupBy("host", "path").agg(best.alias("best"))
    return parts.join(judged, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
