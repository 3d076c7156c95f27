"""Filter URLs using explicit allow/block rules and learned host reputation.

Reputation is a hierarchical beta-binomial model. A host's bad-page rate has a beta prior centred
on its registered domain's estimate, the domain's on its public suffix's, and the suffix's on the
global rate. Each level's prior strength is estimated from the variance between siblings. Hosts
with few labelled pages shrink towards their parent, while those with many rely on their own data.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from statistics import NormalDist
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from marketlake.llm.urls import (
    COMPOUND_SUFFIXES,
    normalise_host,
    extract_host,
    extract_path,
    extract_suffix_and_domain,
)
from marketlake.operators.joins import lookup
from marketlake.storage import materialize

_LEVELS = ("suffix", "domain", "name")
_ADDED_COLUMNS = ("host", "path", "rule", "verdict", "bad_rate", "bad_rate_bound")
# Prior strength in pages: the minimum, the maximum, and the default if no parent has two children.
_WEAKEST = 1.0
_STRONGEST = 1_000.0
_UNINFORMED = 10.0


@dataclass(frozen=True)
class Rule:
    """An allow or block rule that matches a path prefix on a host and all of its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class Reputation:
    """A fitted model with a beta posterior for each known suffix, domain and host.

    Posteriors are stored in the ``belief`` column as ``mean`` and ``weight``. ``strengths`` holds
    the prior strength of each level, and ``overall`` is the global posterior.
    """

    beliefs: dict[str, DataFrame]
    strengths: dict[str, float]
    overall: tuple[float, float]
    compound_suffixes: Collection[str]

    def rate(self, hosts: DataFrame) -> DataFrame:
        """Return each host ``name`` with its ``belief``. Unseen hosts get their ancestors' prior."""
        rated = _add_suffix_and_domain(hosts, self.compound_suffixes)
        rated = rated.withColumn("belief", _beta_params(*map(lit, self.overall)))
        for level in _LEVELS:
            # Combine an unseen child's variance around its parent with the parent's uncertainty.
            strength = self.strengths[level]
            weight = col("belief.weight")
            prior = _beta_params(
                col("belief.mean"), strength * weight / (strength + weight + 1)
            )
            joined = lookup(
                rated, self.beliefs[level].withColumnRenamed("belief", "own"), [level]
            )
            rated = joined.withColumn("belief", coalesce("own", prior)).drop("own")
        return rated.select("name", "belief")


def fit_reputation(
    outcomes: DataFrame, compound_suffixes: Collection[str] = COMPOUND_SUFFIXES
) -> Reputation:
    """Fit the model on all (``url``, ``bad``) rows, skipping those without a host or a label."""
    labels = outcomes.select(
        normalise_host(extract_host("url")).alias("name"), col("bad").cast("int")
    )
    hosts = (
        labels.filter("name != '' AND bad IS NOT NULL")
        .groupBy("name")
        .agg(count("*").alias("pages"), F.sum("bad").alias("bad"))
    )
    hosts = materialize(_add_suffix_and_domain(hosts, compound_suffixes), "hosts")
    num_pages, num_bad = (
        total or 0 for total in hosts.agg(F.sum("pages"), F.sum("bad")).first()
    )
    overall = ((num_bad + 1) / (num_pages + 2), num_pages + 2.0)
    posteriors, strengths = {}, {}
    for parent_level, level in zip((None, *_LEVELS), _LEVELS):
        parent = col(parent_level) if parent_level else lit("")
        nodes = hosts.groupBy(level).agg(
            F.min(parent).alias("parent"),
            F.sum("pages").alias("pages"),
            F.sum("bad").alias("bad"),
        )
        if parent_level:
            nodes = lookup(
                nodes, posteriors[parent_level].toDF("parent", "belief"), ["parent"]
            )
        strengths[level] = strength = estimate_prior_strength(nodes)
        prior_mean = col("belief.mean") if parent_level else overall[0]
        weight = col("pages") + strength
        posterior = _beta_params((col("bad") + prior_mean * strength) / weight, weight)
        posteriors[level] = materialize(
            nodes.select(level, posterior.alias("belief")), "beliefs"
        )
    return Reputation(posteriors, strengths, overall, compound_suffixes)


def estimate_prior_strength(nodes: DataFrame) -> float:
    """Estimate the beta prior's strength from (``parent``, ``pages``, ``bad``) rows.

    Uses the method of moments: the variance between siblings' rates in excess of sampling noise
    gives the intraclass correlation r of a node's pages, and the strength is 1 / r - 1.
    """
    pages = col("pages").cast("double")
    bad = col("bad").cast("double")
    total, dof = F.sum(pages), count("*") - 1
    rate = F.sum(bad) / total
    variance = try_divide(rate * (1 - rate) * total, total - 1)
    parent_stats = nodes.groupBy("parent").agg(
        (F.sum(bad * bad / pages) - rate * rate * total - variance * dof).alias(
            "excess"
        ),
        (variance * (total - F.sum(pages * pages) / total - dof)).alias("scale"),
    )
    excess, scale = parent_stats.agg(F.sum("excess"), F.sum("scale")).first()
    if not scale or scale < 1e-9:
        return _UNINFORMED
    return (
        min(max(scale / excess - 1, _WEAKEST), _STRONGEST) if excess > 0 else _STRONGEST
    )


def classify_urls(
    pages: DataFrame,
    reputation: Reputation,
    rules: Sequence[Rule] = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and host reputation columns for each ``url``.

    The longest matching rule determines the verdict; ties go to the longer host, then to the
    blocking rule. If no rule matches, a page is blocked when its host's bad-page rate exceeds
    ``max_bad_rate`` at the given ``confidence``. ``bad_rate`` is the posterior mean of that rate,
    and ``bad_rate_bound`` is its lower bound.

    A null URL, or one without ``://``, has an empty host and path and is rated as an unseen host.
    All rows are preserved, and existing columns with the same names are overwritten.
    """
    parsed = pages.drop(*_ADDED_COLUMNS).select(
        struct("*").alias("row"),
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
    )
    parsed = parsed.withColumn("name", normalise_host(col("host")))
    host_rates = reputation.rate(parsed.select("name").distinct()).select(
        "name",
        col("belief.mean").alias("bad_rate"),
        _beta_lower_bound(col("belief"), confidence).alias("bad_rate_bound"),
    )
    rule = _longest_matching_rule(rules)
    reputation_verdict = when(col("bad_rate_bound") > max_bad_rate, "block").otherwise(
        "allow"
    )
    classified = lookup(parsed, host_rates, ["name"]).withColumns(
        {"rule": rule["rule"], "verdict": coalesce(rule["verdict"], reputation_verdict)}
    )
    return classified.select("row.*", *_ADDED_COLUMNS)


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    best_match = lit(None).cast("struct<rule: string, verdict: string>")
    dotted_host = concat(lit("."), "host")
    for rule in sorted(
        rules, key=lambda rule: (len(str(rule)), len(rule.host), rule.verdict)
    ):
        matches = dotted_host.endswith(f".{rule.host.lower()}") & col(
            "path"
        ).startswith(rule.path)
        rule_struct = struct(
            lit(str(rule)).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        best_match = when(matches, rule_struct).otherwise(best_match)
    return best_match


def _add_suffix_and_domain(
    hosts: DataFrame, compound_suffixes: Collection[str]
) -> DataFrame:
    suffix, domain = extract_suffix_and_domain(col("name"), compound_suffixes)
    return hosts.withColumns({"suffix": suffix, "domain": domain})


def _beta_params(mean: Column, weight: Column) -> Column:
    return struct(mean.alias("mean"), weight.alias("weight"))


def _beta_lower_bound(params: Column, confidence: float) -> Column:
    """Approximate a beta's lower quantile with the Wilson score bound, which stays in [0, 1]."""
    mean = params["mean"]
    spread = NormalDist().inv_cdf(confidence) ** 2 / (params["weight"] + 1)
    margin = sqrt(spread * mean * (1 - mean) + spread * spread / 4)
    return (mean + spread / 2 - margin) / (1 + spread)
