"""URL filtering by explicit rules, then by trust and distrust propagation over the host graph.

Pages are aggregated by host before any shuffle. The aggregates are checkpointed before being joined
back, because otherwise AQE cannot split the skewed join on a dominant host.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    left,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    struct,
    substring_index,
    translate,
    when,
)

from tickframe.llm.propagation import CHANNELS, DISTRUST, TRUST, is_suspect, propagate
from tickframe.workspace import materialize_lookup, materialize

ALLOW, BLOCK = "allow", "block"
RULES_SCHEMA = "verdict string, host string, path string"

_HREF_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)


def url_host(url: Column | str) -> Column:
    """Extract the host (first `://` up to `/`, `?` or `#`), ASCII lower-cased; empty if absent."""
    return _ascii_lower(coalesce(regexp_extract(url, "://([^/?#]*)", 1), lit("")))


def url_path(url: Column | str) -> Column:
    """Extract the path (after the host, up to `?` or `#`); empty if there is no `://`."""
    return coalesce(regexp_extract(url, "://[^/?#]*([^?#]*)", 1), lit(""))


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    min_distrust: float = 0.01,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Return a `verdict`, with its rule and scores, for each page (`page_id`, `url`, `html`).

    A rule (`verdict`, `host`, `path`) matches its host and all subdomains by path prefix. The
    longest match wins and is reported in `rule`; block wins ties. Hosts with more than half their
    pages allowed, or more than half blocked, by rules seed the propagation. A page with no matching
    rule is blocked if its host's `distrust` is at least `min_distrust` and exceeds `trust`. Scores
    are propagated only until they can no longer change a verdict, or converge within `tolerance`.

    A null or malformed URL has an empty `host` and `path`, and is allowed. Null HTML has no links,
    and rules containing a null are ignored. Duplicate pages get the same verdict, and duplicate
    links count once. Long pages are read in full, and other columns are ignored. With no rules
    every page is allowed, and empty input returns an empty result.
    """
    parsed_urls = pages.select(
        "page_id", url_host("url").alias("host"), url_path("url").alias("path")
    )
    labelled = materialize(_apply_rules(parsed_urls, rules))
    scores = propagate(
        extract_host_links(pages), _seeds(labelled), damping, tolerance, min_distrust
    )
    trust, distrust = (coalesce(channel, lit(0.0)) for channel in CHANNELS)
    link_verdict = when(is_suspect(trust, distrust, min_distrust), BLOCK).otherwise(
        ALLOW
    )
    scored = labelled.join(scores, "host", "left").select(*labelled.columns, *CHANNELS)
    verdict = coalesce("verdict", link_verdict)
    return scored.withColumns({"verdict": verdict, TRUST: trust, DISTRUST: distrust})


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return the distinct (`source`, `target`) links between hosts, excluding self-links."""
    targets = array_distinct(regexp_extract_all("html", lit(_HREF_HOST_PATTERN)))
    links = pages.select(
        url_host("url").alias("source"), explode_outer(targets).alias("target")
    )
    links = links.withColumn("target", _ascii_lower(col("target")))
    return links.filter("source != '' AND source != target").distinct()


def _apply_rules(parsed_urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the best matching `rule` and its `verdict` to each page.

    Rules are matched with an equi-join. The join keys are each host suffix that has rules and the
    path truncated to each of those rules' prefix lengths, so hosts with many rules stay cheap.
    """
    rules = rules.select(
        "verdict", _ascii_lower(col("host")).alias("domain"), "path"
    ).dropna()
    rules = rules.filter(col("verdict").isin(ALLOW, BLOCK) & (col("domain") != ""))
    strictest_verdict = F.max("verdict").alias("says")
    rules = rules.groupBy("domain", col("path").alias("prefix")).agg(strictest_verdict)
    max_depth = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    prefix_lengths = rules.select("domain", length("prefix").alias("length")).distinct()

    suffixes = [
        substring_index("host", ".", -depth) for depth in range(1, max_depth + 1)
    ]
    distinct_urls = parsed_urls.select("host", "path").distinct()
    probes = distinct_urls.withColumn(
        "domain", explode(array_distinct(array(*suffixes)))
    )
    probes = probes.join(materialize_lookup(prefix_lengths), "domain")
    probes = probes.withColumn("prefix", left("path", col("length")))
    rule_name = concat("domain", "prefix")
    priority = struct(
        length(rule_name), col("says").alias("verdict"), rule_name.alias("rule")
    )
    matches = probes.join(rules, ["domain", "prefix"])
    best_matches = matches.groupBy("host", "path").agg(F.max(priority).alias("best"))
    labelled = parsed_urls.join(materialize(best_matches), ["host", "path"], "left")
    return labelled.select("page_id", "host", "path", "best.rule", "best.verdict")


def _seeds(labelled: DataFrame) -> DataFrame:
    def has_majority(verdict: str) -> Column:
        return 2 * count_if(col("verdict") == verdict) > count("*")

    channel = when(has_majority(ALLOW), TRUST).when(has_majority(BLOCK), DISTRUST)
    return (
        labelled.filter("host != ''")
        .groupBy("host")
        .agg(channel.alias("channel"))
        .dropna()
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
