"""URL filtering by explicit rules, falling back to link-based host reputation.

Trust propagates from allowed hosts along links, as good sites seldom link to bad ones (Gyöngyi, Garcia-Molina and
Pedersen, "Combating web spam with TrustRank", 2004). Distrust propagates from blocked hosts along reversed links, as
it is mostly bad sites that link to bad ones (Krishnan and Raj, "Web spam detection with Anti-Trust Rank", 2006).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.functions.measures import row_count, total
from lakemart.llm.arrays import let, index_range
from lakemart.llm.corpus import pack_row_struct
from lakemart.operators.joins import JoinSide
from lakemart.operators.skew import (
    get_skew_threshold,
    spread_join,
    estimate_num_partitions,
)
from lakemart.runtime import checkpoint_dataframe, checkpoint_with_metrics

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s<>]+)"""
)
_DOMAIN_PATTERN = r"^[^.]+\..*[^0-9.]\z"
# Common country-code public suffixes, such as co.uk, under which unrelated sites are registered.
_COUNTRY_SUFFIX_PATTERN = r"^(ac|co|com|edu|go|gob|gov|mil|ne|net|or|org)\.[a-z]{2}\z"
_MAX_DNS_LABELS = 127
_OUTPUT_COLUMNS = ("host", "path", "rule", "verdict", "trust", "distrust")


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for URLs on a lowercase host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A verdict is {ALLOW} or {BLOCK}, not {self.verdict}")

    def __str__(self) -> str:
        return self.host + self.path


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    seeds: DataFrame | None = None,
    min_distrust: float = 1.0,
    damping: float = 0.85,
    hops: int = 20,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` to pages with ``url`` and ``html``.

    The longest matching rule applies, with ties broken by list order. A URL that matches no rule is blocked if its
    host's distrust is at least ``min_distrust`` and exceeds its trust. A host's seed scores are the fractions of its
    pages that the rules allow and block, so a fully blocked host starts with a distrust of 1.

    A URL that is null or has no ``://`` gets an empty host and path, is excluded from the graph, and is allowed.
    Null ``html`` has no links. Duplicate rows are preserved, but duplicate links count only once.

    Args:
        seeds: Any number of additional seed scores, as rows of ``host``, ``trust`` and ``distrust``.
    """
    parsed_pages = pack_row_struct(
        pages.drop(*_OUTPUT_COLUMNS),
        _extract_host().alias("host"),
        _extract_url_part(2).alias("path"),
    )
    pages_with_rules = parsed_pages.withColumn("fit", _longest_matching_rule(rules))
    verdict_fractions = (
        F.count_if(F.col("fit.verdict") == verdict) / row_count()
        for verdict in (ALLOW, BLOCK)
    )
    all_seeds = (
        pages_with_rules.filter("host != ''")
        .groupBy("host")
        .agg(*verdict_fractions)
        .toDF("host", "trust", "distrust")
    )
    if seeds is not None:
        all_seeds = all_seeds.unionByName(seeds.select(all_seeds.columns))

    host_scores = JoinSide(
        propagate_trust(build_host_edges(pages), all_seeds, damping, hops)
    )
    scored_pages = host_scores.join_to_skewed(
        pages_with_rules, "host", ["row.url"]
    ).fillna(0.0, ["trust", "distrust"])
    is_suspect = (F.col("distrust") >= min_distrust) & (
        F.col("distrust") > F.col("trust")
    )
    verdict = F.coalesce("fit.verdict", F.when(is_suspect, BLOCK).otherwise(ALLOW))
    return scored_pages.select(
        "row.*",
        "host",
        "path",
        "fit.rule",
        verdict.alias("verdict"),
        "trust",
        "distrust",
    )


def build_host_edges(pages: DataFrame) -> DataFrame:
    """Return distinct ``source`` to ``target`` edges: hyperlinks, plus bidirectional host-to-parent-domain edges.

    Parent edges make a site share reputation with its subdomains, which spammers can create for free and which need
    not link to each other. They cover every level up to the registered domain, including levels with no pages.
    """
    linked_hosts = F.coalesce(
        F.regexp_extract_all("html", F.lit(_LINKED_HOST_PATTERN), 1), F.array()
    )
    raw_links = pages.select(
        _extract_host().alias("source"),
        F.explode(F.array_distinct(linked_hosts)).alias("target"),
    )
    hyperlinks = raw_links.withColumn("target", _ascii_lower(F.col("target")))

    def pair_with_parents(domains: Column) -> Column:
        return F.transform(
            domains,
            lambda host, i: F.struct(
                host.alias("host"), F.get(domains, i + 1).alias("parent")
            ),
        )

    hosts = pages.select(_extract_host().alias("host")).distinct()
    parent_edges = hosts.select(
        F.inline(let(_host_and_parent_domains(F.col("host")), pair_with_parents))
    )
    bidirectional_edges = parent_edges.selectExpr(
        "stack(2, host, parent, parent, host)"
    )
    return (
        hyperlinks.union(bidirectional_edges)
        .filter("source != '' AND target != '' AND source != target")
        .distinct()
    )


def propagate_trust(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, hops: int = 20
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for each ``host`` reachable from a seed over the distinct ``links``.

    Each score is a personalised PageRank in units of one seed, summed over walks of up to ``hops`` links. In each
    iteration, a host splits ``damping`` times the score it just received equally among its neighbours. Scores are
    rounded to nine decimal places so that floating-point summation order cannot break a tie.
    """
    bidirectional_edges = F.array(
        F.struct(
            F.lit(True).alias("trusted"),
            F.col("source").alias("host"),
            F.col("target").alias("next"),
        ),
        F.struct(
            F.lit(False).alias("trusted"),
            F.col("target").alias("host"),
            F.col("source").alias("next"),
        ),
    )
    edges = links.select(F.inline(bidirectional_edges))
    edges = edges.selectExpr(
        "struct(trusted, host) AS node", "struct(trusted, next AS host) AS next"
    )
    edges, metrics = checkpoint_with_metrics(edges, rows=row_count())
    num_partitions = estimate_num_partitions(links.sparkSession, metrics["rows"])

    # Salt the edges of high-degree nodes once up front; their contributions are then replicated to each salt.
    degrees = checkpoint_dataframe(
        edges.groupBy("node").agg(row_count().alias("degree")).coalesce(num_partitions)
    )
    num_salts = F.ceil(F.col("degree") / get_skew_threshold(links.sparkSession))
    edges = spread_join(edges, degrees, "node", ["next"], known_rows=metrics["rows"])
    edges = checkpoint_dataframe(
        edges.select(
            "node", F.pmod(F.xxhash64("next"), num_salts).alias("share"), "next"
        ).coalesce(num_partitions)
    )

    def aggregate_messages(messages: DataFrame) -> DataFrame:
        by_node = messages.unionByName(degrees, allowMissingColumns=True).groupBy(
            "node"
        )
        return by_node.agg(
            F.sum("amount").alias("amount"), F.max("degree").alias("degree")
        ).filter("amount > 0")

    seed_scores = seeds.selectExpr(
        "host",
        "stack(2, true, double(trust), false, double(distrust)) AS (trusted, amount)",
    )
    seed_scores = aggregate_messages(
        seed_scores.selectExpr("struct(trusted, host) AS node", "amount")
    )
    frontier, metrics = checkpoint_with_metrics(seed_scores, onward=F.count("degree"))
    all_scores = frontier
    contribution = (damping * F.col("amount") / F.col("degree")).alias("amount")
    for _ in range(hops):
        if not metrics["onward"]:
            break
        salted_messages = frontier.select(
            "node",
            F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("share"),
            contribution,
        )
        next_frontier = aggregate_messages(
            edges.join(salted_messages, ["node", "share"]).selectExpr(
                "next AS node", "amount"
            )
        )
        frontier, metrics = checkpoint_with_metrics(
            next_frontier.coalesce(num_partitions), onward=F.count("degree")
        )
        all_scores = all_scores.union(frontier)

    score_totals = (
        F.round(total(F.when(F.col("node.trusted") == is_trusted, F.col("amount"))), 9)
        for is_trusted in (True, False)
    )
    return (
        all_scores.groupBy("node.host")
        .agg(*score_totals)
        .toDF("host", "trust", "distrust")
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return the ``rule`` and ``verdict`` of the longest rule matching ``host`` and ``path``, or null if none does."""
    host = F.concat(F.lit("."), "host")
    match_exprs = []
    for rule in sorted(rules, key=lambda rule: -len(str(rule))):
        rule_struct = F.struct(
            F.lit(str(rule)).alias("rule"), F.lit(rule.verdict).alias("verdict")
        )
        match_exprs.append(
            F.when(
                host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
                rule_struct,
            )
        )
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _host_and_parent_domains(host: Column) -> Column:
    """Return a host and its parent domains, nearest first. Suffixes over the DNS label limit are skipped."""

    def build_suffixes(labels: Column) -> Column:
        lengths = F.reverse(
            index_range(F.least(F.size(labels), F.lit(_MAX_DNS_LABELS + 1)))
        )
        return F.transform(
            lengths,
            lambda size: F.array_join(
                F.slice(labels, F.size(labels) - size + 1, size), "."
            ),
        )

    def is_domain(name: Column) -> Column:
        return name.rlike(_DOMAIN_PATTERN) & ~name.rlike(_COUNTRY_SUFFIX_PATTERN)

    return F.array_prepend(
        F.filter(let(F.split(host, r"\."), build_suffixes), is_domain), host
    )


def _extract_host() -> Column:
    return _ascii_lower(_extract_url_part(1))


def _extract_url_part(group: int) -> Column:
    return F.coalesce(F.regexp_extract("url", _HOST_AND_PATH_PATTERN, group), F.lit(""))


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, ascii_uppercase, ascii_lowercase)
