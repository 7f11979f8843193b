"""Allow or block web pages using host and path rules, falling back to host reputation when no rule matches."""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftmetrics.llm.frames import passthrough_struct, checkpoint_frame
from shiftmetrics.llm.link_graph import propagate_trust
from shiftmetrics.operators.lookup import Lookup

RULES_SCHEMA = "host string, path string, verdict string"

# Hostname keywords that mark a host as a blocked seed: adult, gambling, drug and spam sites.
BLOCKED_WORDS = (
    "adult",
    "bets",
    "betting",
    "casino",
    "escort",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINK_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
)
_OUTPUT_COLUMNS = ("host", "path", "rule", "verdict", "trust", "distrust")


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    *,
    blocked_words: Sequence[str] = BLOCKED_WORDS,
    min_distrust: float = 0.1,
    **propagation_options: float,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` to ``pages`` (``url``, ``html``).

    A rule (see ``RULES_SCHEMA``; the verdict is allow or block) matches URLs on its host and all subdomains by path
    prefix. The longest matching rule applies, and block wins ties. Rules with a null field are ignored.

    If no rule matches, a page is blocked when its host's distrust is at least ``min_distrust`` and exceeds its trust.
    Blocked seeds are hosts whose root path is blocked by a rule or whose name contains one of ``blocked_words``.
    Trusted seeds are the remaining hosts that match an allow rule. ``propagation_options`` are passed to
    ``link_graph.propagate_trust``.

    A URL that is null or lacks ``://`` gets an empty host and path and is allowed by default.
    Null HTML has no links. Every row is classified, including duplicates.
    """
    parsed = pages.select(
        passthrough_struct(pages, _OUTPUT_COLUMNS),
        _extract_host().alias("host"),
        _extract_url_part(2).alias("path"),
    )
    edges = checkpoint_frame(extract_host_links(pages))
    hosts = (
        parsed.select("host")
        .union(edges.select("target"))
        .filter("host != ''")
        .distinct()
    )
    hosts = checkpoint_frame(_with_rules(hosts, rules))
    reputation = hosts.join(
        propagate_trust(
            edges, _select_seed_hosts(hosts, blocked_words), **propagation_options
        ),
        "host",
        "left",
    )

    scored = (
        Lookup.of(reputation, "host").attach(parsed).fillna(0.0, ["trust", "distrust"])
    )
    reputation_verdict = F.when(
        (F.col("distrust") >= min_distrust) & (F.col("distrust") > F.col("trust")),
        "block",
    )
    return (
        scored.withColumn("deciding", _first_matching_rule(F.col("path")))
        .withColumn("rule", F.col("deciding.name"))
        .withColumn(
            "verdict",
            F.coalesce("deciding.verdict", reputation_verdict, F.lit("allow")),
        )
        .select("row.*", *_OUTPUT_COLUMNS)
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return the distinct (``source``, ``target``) host pairs for links between different hosts."""
    targets = F.explode(
        F.array_distinct(F.regexp_extract_all("html", F.lit(_LINK_HOST_PATTERN), 1))
    ).alias("target")
    links = pages.select(_extract_host().alias("source"), targets).withColumn(
        "target", _ascii_lower(F.col("target"))
    )
    return links.filter("source != '' AND source != target").distinct()


def _with_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Add a ``rules`` column with the rules for each host and its parent domains, ordered by precedence."""
    rules = (
        rules.select(_ascii_lower(F.col("host")).alias("domain"), "path", "verdict")
        .dropna()
        .distinct()
    )
    entry_expr = "struct(length(domain || path) AS length, verdict, domain || path AS name, path AS prefix) AS entry"
    rule_lookup = Lookup.of(rules.selectExpr("domain", entry_expr), "domain")
    max_depth = (
        rule_lookup.rows.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    )
    domains = F.array_distinct(
        F.array(
            *(
                F.substring_index("host", ".", -depth)
                for depth in range(1, max_depth + 1)
            )
        )
    )
    host_rules = rule_lookup.attach(hosts.withColumn("domain", F.explode(domains)))
    return host_rules.groupBy("host").agg(
        F.sort_array(F.collect_list("entry"), asc=False).alias("rules")
    )


def _first_matching_rule(path: Column) -> Column:
    return F.get(F.filter("rules", lambda rule: path.startswith(rule["prefix"])), 0)


def _select_seed_hosts(hosts: DataFrame, blocked_words: Sequence[str]) -> DataFrame:
    has_blocked_word = F.arrays_overlap(
        F.split("host", "[^a-z]+"), F.lit(list(blocked_words)).cast("array<string>")
    )
    is_blocked = has_blocked_word | _first_matching_rule(F.lit("/"))[
        "verdict"
    ].eqNullSafe("block")
    return hosts.filter(is_blocked | F.array_contains("rules.verdict", "allow")).select(
        "host", (~is_blocked).alias("trusted")
    )


def _extract_host() -> Column:
    return _ascii_lower(_extract_url_part(1))


def _extract_url_part(group: int) -> Column:
    return F.coalesce(F.regexp_extract("url", _URL_PATTERN, group), F.lit(""))


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
