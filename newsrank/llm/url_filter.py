"""Classify URLs with allow/block rules, falling back to host reputation in the link graph.

Trust propagates from allowed hosts along links as personalised PageRank (Gyöngyi et al.,
"Combating Web Spam with TrustRank", 2004). Distrust propagates backwards from blocked hosts to the
hosts that link to them (Krishnan and Raj, "Web Spam Detection with Anti-Trust Rank", 2006).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsrank.functions.columns import computed_once
from newsrank.operators.graphs import iterate
from newsrank.operators.skew import fits_broadcast, lookup_join
from newsrank.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//([^/?#\s"'<>]+)"""
)


@dataclass(frozen=True)
class UrlRule:
    """An allow/block rule for URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule must {ALLOW} or {BLOCK}, not {self.verdict}")


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] | DataFrame,
    threshold: float = 0.1,
    damping: float = 0.85,
    iterations: int = 20,
) -> DataFrame:
    """Classify each `(page_id, url, html)` row as allowed or blocked.

    Returns `(page_id, host, path, rule, verdict, trust, distrust)`. `rules` is a list, or a
    DataFrame of any size with the schema `match_rules` expects. A URL with no matching rule is
    blocked if its host's distrust exceeds its trust by more than `threshold`. A host's seed trust
    and distrust are the fractions of its pages that the rules allow and block, respectively.

    A URL that is null or lacks `://` gets an empty host and path and zero scores, and is allowed.
    Null or empty `html` contributes no links, and long `html` is scanned in full. Duplicate rows
    are each classified and counted, null ids are preserved, and extra columns are ignored. Empty
    input returns no rows.
    """
    if not isinstance(rules, DataFrame):
        rules = build_rule_table(pages.sparkSession, rules)
    parsed_pages = with_host_and_path(pages.select("page_id", "url", "html"))
    urls = materialize(parsed_pages.select("page_id", "host", "path"))
    urls_with_rules = materialize(
        lookup_join(urls, match_rules(urls, rules), ["host", "path"], "left")
    )
    seeds = (
        urls_with_rules.filter(F.col("host") != "")
        .groupBy("host")
        .agg(
            (F.count_if(F.col("verdict") == ALLOW) / F.count("*")).alias("trust"),
            (F.count_if(F.col("verdict") == BLOCK) / F.count("*")).alias("distrust"),
        )
    )
    scores = materialize(
        propagate_trust(build_host_edges(parsed_pages), seeds, damping, iterations)
    )
    trust = F.zeroifnull("trust")
    distrust = F.zeroifnull("distrust")
    graph_verdict = F.when(distrust - trust > threshold, BLOCK).otherwise(ALLOW)
    return lookup_join(urls_with_rules, scores, "host", "left").select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("verdict", graph_verdict).alias("verdict"),
        trust.alias("trust"),
        distrust.alias("distrust"),
    )


def build_rule_table(spark: SparkSession, rules: Sequence[UrlRule]) -> DataFrame:
    """Convert a list of rules to a `(verdict, host, path)` DataFrame."""
    schema = pa.schema(dict.fromkeys(("verdict", "host", "path"), pa.string()))
    return spark.createDataFrame(
        pa.Table.from_pylist([vars(rule) for rule in rules], schema)
    )


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return `(host, path, rule, verdict)` for each distinct `(host, path)` that matches a rule.

    A `(verdict, host, path)` rule matches its host and all subdomains by path prefix. The longest
    rule takes precedence; ties go to the block rule, then to the longer host. Rules are
    deduplicated. A rule with a null field or an unknown verdict raises `ValueError`.

    Each URL is looked up once per distinct prefix length among its domains' rules, so the cost per
    URL does not grow with the number of rules.
    """
    is_valid = (
        F.col("verdict").isin(ALLOW, BLOCK) & F.isnotnull("host") & F.isnotnull("path")
    )
    unique_rules = materialize(
        rules.groupBy(F.col("host").alias("domain"), F.col("path").alias("prefix")).agg(
            F.bool_or(F.col("verdict") == BLOCK).alias("blocks"),
            F.bool_and(is_valid.eqNullSafe(True)).alias("is_whole"),
        )
    )
    n_invalid, max_depth = unique_rules.agg(
        F.count_if(~F.col("is_whole")), F.max(_n_labels("domain"))
    ).first()
    if n_invalid:
        raise ValueError(
            f"{n_invalid} rules lack a host or a path, or neither {ALLOW} nor {BLOCK}"
        )

    depths = F.sequence(F.lit(1), F.least(_n_labels("host"), F.lit(max_depth or 1)))
    domains = F.transform(
        depths,
        lambda depth: F.call_function(
            "substring_index", F.col("host"), F.lit("."), -depth
        ),
    )
    host_domains = (
        urls.select("host").distinct().withColumn("domain", F.explode(domains))
    )
    prefix_lengths = unique_rules.select(
        "domain", F.length("prefix").alias("length")
    ).distinct()
    host_prefix_lengths = materialize(
        lookup_join(host_domains, prefix_lengths, "domain")
    )
    candidates = (
        lookup_join(urls.select("host", "path"), host_prefix_lengths, "host")
        .filter(F.col("length") <= F.length("path"))
        .withColumn("prefix", F.left("path", "length"))
    )
    rule_name = F.concat("domain", "prefix").alias("rule")
    precedence = F.struct(F.length(rule_name), "blocks", F.length("domain"), rule_name)
    verdict = F.when(F.col("best.blocks"), BLOCK).otherwise(ALLOW)
    return (
        lookup_join(candidates, unique_rules, ["domain", "prefix"])
        .groupBy("host", "path")
        .agg(F.max(precedence).alias("best"))
        .select("host", "path", "best.rule", verdict.alias("verdict"))
    )


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add `host` (ASCII-lowercased) and `path`, parsed from after the first `://` in `url`."""
    url = F.coalesce("url", F.lit(""))
    host, path = (F.regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    return computed_once(
        pages.drop("host", "path"), {"host": _ascii_lower(host), "path": path}
    )


def build_host_edges(pages: DataFrame) -> DataFrame:
    """Build `(source, target, weight)` edges between hosts, weighted by linking page count.

    Each host also gets one link to and from its parent domain, unless that is a top-level domain,
    so that a subdomain without links inherits its site's reputation.
    """
    source_pages = pages.filter(F.col("host") != "").select(
        F.col("host").alias("source"), "html"
    )
    linked_hosts = F.transform(
        F.regexp_extract_all("html", F.lit(_LINKED_HOST), 1), _ascii_lower
    )
    links = source_pages.select(
        "source", F.explode(F.array_distinct(linked_hosts)).alias("target")
    )

    parent_domain = F.regexp_extract(
        "source", r"^[^.]+\.([^.].*\.\p{L}[^.]*)$", 1
    ).alias("above")
    host_parents = (
        source_pages.select("source")
        .distinct()
        .select("source", parent_domain)
        .filter("above != ''")
    )
    bidirectional_edges = F.stack(F.lit(2), "source", "above", "above", "source").alias(
        "source", "target"
    )
    return (
        links.filter(F.col("source") != F.col("target"))
        .unionByName(host_parents.select(bidirectional_edges))
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )


def propagate_trust(
    edges: DataFrame, seeds: DataFrame, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Propagate `(host, trust, distrust)` seed scores over `(source, target, weight)` edges.

    Each iteration sets a host's score to (1 - `damping`) times its seed score plus `damping` times
    its neighbours' contributions, which are proportional to edge weight. Dangling nodes get a
    self-loop, so the seed totals are preserved and scores are comparable across graph sizes.
    Unreached hosts are omitted. Edges with a null field or a non-positive weight are ignored.
    """
    unpivoted_scores = F.stack(F.lit(2), F.lit(True), "trust", F.lit(False), "distrust")
    seed_scores = materialize(
        seeds.select("host", unpivoted_scores.alias("trusting", "value"))
        .dropna()
        .filter("value > 0")
    )
    transitions = _compute_transition_weights(edges, seed_scores)
    # Every scored host has an outgoing transition, so the transitions bound the number of scores.
    can_broadcast = fits_broadcast(transitions, "host")
    restart_scores = seed_scores.withColumn("value", (1 - damping) * F.col("value"))

    def update_scores(scores: DataFrame) -> DataFrame:
        joined = lookup_join(
            transitions,
            F.broadcast(scores) if can_broadcast else scores,
            ["host", "trusting"],
        )
        contribution = (damping * F.col("value") * F.col("share")).alias("value")
        incoming = joined.select(
            F.col("receiver").alias("host"), "trusting", contribution
        )
        grouped = incoming.unionByName(restart_scores).groupBy("host", "trusting")
        return grouped.agg(F.sum("value").alias("value"))

    def sum_scores(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("value")).otherwise(0.0))

    is_trust = F.col("trusting")
    scores = iterate(seed_scores, update_scores, iterations).groupBy("host")
    return scores.agg(
        sum_scores(is_trust).alias("trust"), sum_scores(~is_trust).alias("distrust")
    )


def _compute_transition_weights(edges: DataFrame, seed_scores: DataFrame) -> DataFrame:
    """Compute the `share` of its trust or distrust that each `host` sends to each `receiver`."""
    non_null_edges = edges.select(
        "source", "target", F.col("weight").cast("double")
    ).dropna()
    forward = ("source", F.lit(True), "target")
    reverse = ("target", F.lit(False), "source")
    directions = F.stack(F.lit(2), *forward, *reverse).alias(
        "host", "trusting", "receiver"
    )
    directed_edges = materialize(
        non_null_edges.filter("weight > 0").select(directions, "weight")
    )
    endpoints = F.stack(F.lit(2), "host", "weight", "receiver", F.lit(0.0)).alias(
        "host", "weight"
    )
    out_weights = (
        directed_edges.select("trusting", endpoints)
        .unionByName(seed_scores.select("host", "trusting", F.lit(0.0).alias("weight")))
        .groupBy("host", "trusting")
        .agg(F.sum("weight").alias("total"))
    )
    transitions = lookup_join(directed_edges, out_weights, ["host", "trusting"]).select(
        "host",
        "trusting",
        "receiver",
        (F.col("weight") / F.col("total")).alias("share"),
    )
    self_loops = out_weights.filter(F.col("total") == 0).select(
        "host", "trusting", F.col("host").alias("receiver"), F.lit(1.0).alias("share")
    )
    return materialize(transitions.unionByName(self_loops))


def _n_labels(host_col: str) -> Column:
    return F.size(F.split(host_col, r"\."))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
