"""URL filtering: curated allow/block rules are applied first, then host reputation.

Each host's share of bad pages is estimated with a hierarchical beta-binomial model. The host's prior is centred on
its registered domain's estimate, the domain's on its public suffix's, and the suffix's on the global share. Hosts
with few labelled pages therefore shrink towards their domain, while hosts with many rely on their own data.
Everything runs in the JVM.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contractflow.llm.scratch import materialize_lookup, save, save_and_sum

# Common public suffixes of more than one label. Pass the full public suffix list where it matters.
MULTI_LABEL_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.uk",
    "com.au",
    "com.br",
    "com.cn",
    "github.io",
    "org.uk",
)

# Keywords that indicate gambling, pharmacy, loan and adult spam.
SPAM_TERMS = (
    "bets",
    "betting",
    "casino",
    "cialis",
    "escort",
    "jackpot",
    "payday",
    "pills",
    "porn",
    "viagra",
    "xxx",
)

# Prior weight as a pseudo-count of pages: minimum, maximum, and the default when it cannot be estimated.
_WEAKEST, _STRONGEST, _UNKNOWN = 2.0, 1000.0, 10.0
_LETTERS = "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class ReputationPolicy:
    """A host is blocked if its share of bad pages exceeds ``max_bad_share`` with the given ``confidence``."""

    max_bad_share: float = 0.5
    confidence: float = 0.95
    long_suffixes: Sequence[str] = MULTI_LABEL_SUFFIXES

    def __post_init__(self) -> None:
        if not 0.5 <= self.confidence <= 0.999:
            raise ValueError("confidence must lie from 0.5 to 0.999")


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the host and path from a URL. Both are empty if the URL is null or has no ://.

    The host runs from the first :// up to /, ? or #, with ASCII letters lowercased. The path runs up to ? or #.
    """
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return F.translate(host, _LETTERS.upper(), _LETTERS).alias("host"), path.alias(
        "path"
    )


def contains_spam_terms(html: Column, terms: Sequence[str] = SPAM_TERMS) -> Column:
    """Check whether any term occurs as a whole word, as a noisy label for unlabelled pages. Null input gives null."""
    return html.rlike(
        rf"(?i)(?<![a-z0-9])(?:{'|'.join(map(re.escape, terms))})(?![a-z0-9])"
    )


def compute_host_reputation(
    outcomes_df: DataFrame, policy: ReputationPolicy = ReputationPolicy()
) -> DataFrame:
    """Compute the posterior mean and lower credible bound of the ``bad`` share for each ``host``.

    Rows with a null ``bad`` are unlabelled. Hosts without labels inherit the estimate of their domain or suffix.
    """
    hosts_df = outcomes_df.groupBy("host").agg(
        F.expr("count(bad) AS labelled"), F.expr("count_if(bad) AS bad")
    )
    hosts_df, labelled_count, bad_count = save_and_sum(
        _with_domain_and_suffix(hosts_df, policy.long_suffixes), "labelled", "bad"
    )
    sum_exprs = F.expr("sum(labelled) AS labelled"), F.expr("sum(bad) AS bad")
    domains_df = save(hosts_df.groupBy("suffix", "domain").agg(*sum_exprs))
    suffixes_df = domains_df.groupBy("suffix").agg(*sum_exprs)

    posterior_df = _shrink_to_prior(
        suffixes_df.withColumn(
            "prior", F.lit((bad_count + 0.5) / (labelled_count + 1))
        ),
        _estimate_prior_weight(suffixes_df, []),
    )
    for children_df, parent_keys in (
        (domains_df, ["suffix"]),
        (hosts_df, ["suffix", "domain"]),
    ):
        priors_df = posterior_df.select(*parent_keys, F.col("bad_share").alias("prior"))
        priors_df = materialize_lookup(
            priors_df, f"32 + 2 * octet_length({parent_keys[-1]})"
        )
        posterior_df = _shrink_to_prior(
            children_df.join(priors_df, parent_keys),
            _estimate_prior_weight(children_df, parent_keys),
        )
    lower_bound = beta_lower_bound(
        F.col("alpha"), F.col("beta"), policy.confidence
    ).alias("bad_share_bound")
    return posterior_df.select(
        "host", "domain", "suffix", "labelled", "bad", "bad_share", lower_bound
    )


def classify_urls(
    pages_df: DataFrame,
    is_bad: Column,
    rules: Mapping[str, str],
    policy: ReputationPolicy = ReputationPolicy(),
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, matched ``rule``, ``verdict`` and host reputation.

    ``is_bad`` is the page's label, or null if unlabelled. ``rules`` maps a host and path, such as "example.org/es/",
    to "allow" or "block". A rule matches its host and all subdomains by path prefix. The longest matching rule takes
    precedence, with ties broken by the longer host. Pages that match no rule are classified by host reputation.

    A URL that is null or has no :// gets an empty host and path and is blocked. Duplicate rows are each counted and
    classified. Null ids are preserved, other columns are ignored, and empty input yields no rows.
    """
    if not set(rules.values()) <= {"allow", "block"}:
        raise ValueError("a rule must say 'allow' or 'block'")
    parsed_df = pages_df.select(
        "page_id",
        *parse_host_and_path(F.col("url")),
        is_bad.cast("boolean").alias("bad"),
    )
    reputation_df = compute_host_reputation(
        parsed_df.filter("host != ''"), policy
    ).select("host", "bad_share", "bad_share_bound")

    host = F.col("host")
    null_rule = F.lit(None).cast("string")
    rule_matches = []
    for rule in sorted(
        rules, key=lambda rule: (len(rule), len(rule.partition("/")[0])), reverse=True
    ):
        rule_host = rule.partition("/")[0]
        host_matches = (host == rule_host.lower()) | host.endswith(
            f".{rule_host.lower()}"
        )
        rule_matches.append(
            F.when(
                host_matches & F.col("path").startswith(rule[len(rule_host) :]), rule
            )
        )
    blocked_by_rule = F.col("rule").isin(
        [rule for rule, verdict in rules.items() if verdict == "block"]
    )
    blocked_by_reputation = (host == "") | (
        F.col("bad_share_bound") > policy.max_bad_share
    )
    is_blocked = F.when(F.col("rule").isNull(), blocked_by_reputation).otherwise(
        blocked_by_rule
    )
    return (
        parsed_df.join(
            materialize_lookup(reputation_df, "32 + octet_length(host)"), "host", "left"
        )
        .withColumn("rule", F.coalesce(*rule_matches, null_rule))
        .withColumn("verdict", F.when(is_blocked, "block").otherwise("allow"))
        .select(
            "page_id", "host", "path", "rule", "verdict", "bad_share", "bad_share_bound"
        )
    )


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Return the one-sided lower bound of a beta distribution, using Paulson's cube-root approximation (1942).

    The error is at most 0.011 when both shape parameters are at least 1. Below that the bound is underestimated,
    which favours allowing the host.
    """
    z = NormalDist().inv_cdf(confidence)
    beta = F.greatest(beta, F.lit(1.0))
    a, b = 1 / (9 * alpha), 1 / (9 * beta)
    spread = F.sqrt(a * (1 - b) ** 2 + b * (1 - a) ** 2 - z * z * a * b)
    root = F.greatest(
        ((1 - a) ** 2 - z * z * a) / ((1 - a) * (1 - b) + z * spread), F.lit(0.0)
    )
    return F.when(alpha >= 1, 1 - beta / (beta + alpha * root**3)).otherwise(0.0)


def _with_domain_and_suffix(
    hosts_df: DataFrame, multi_label_suffixes: Sequence[str]
) -> DataFrame:
    """Add ``suffix`` and ``domain``, ignoring userinfo, port and any trailing dot. An IP address is its own domain."""
    hostname = F.regexp_replace("host", r"^.*@|\.?(:\d*)?$", "")
    suffix_label_count = F.lit(1)
    for label_count in sorted(
        {suffix.count(".") + 1 for suffix in multi_label_suffixes}
    ):
        suffixes = [
            suffix
            for suffix in multi_label_suffixes
            if suffix.count(".") + 1 == label_count
        ]
        suffix_label_count = F.when(
            F.substring_index("name", ".", -label_count).isin(suffixes), label_count
        ).otherwise(suffix_label_count)
    is_ip_address = r"name RLIKE '^([0-9.]+|\\[.*\\])$'"
    return (
        hosts_df.withColumn("name", hostname)
        .withColumn("labels", suffix_label_count)
        .selectExpr(
            "* EXCEPT (name, labels)",
            f"if({is_ip_address}, '', substring_index(name, '.', -labels)) AS suffix",
            f"if({is_ip_address}, name, substring_index(name, '.', -labels - 1)) AS domain",
        )
    )


def _estimate_prior_weight(children_df: DataFrame, parent_keys: Sequence[str]) -> float:
    """Estimate the prior weight, as a pseudo-count of pages, from the overdispersion among each parent's children.

    Uses Kleinman's moment estimator of the beta-binomial correlation (1973), pooled over all parents.
    """
    parent_stats_df = (
        children_df.filter("labelled > 0")
        .groupBy(*parent_keys)
        .agg(
            F.expr("count(*) - 1 AS freedom"),
            F.expr("sum(labelled) AS pages"),
            F.expr("sum(bad) / sum(labelled) AS share"),
            F.expr("sum(pow(bad, 2) / labelled) AS moment"),
            F.expr("sum(pow(labelled, 2)) AS squares"),
        )
    )
    excess_variance, scale = parent_stats_df.selectExpr(
        "sum(moment - pages * share * share - share * (1 - share) * freedom)",
        "sum(share * (1 - share) * (pages - squares / pages - freedom))",
    ).first()
    if not scale or scale < 1e-9:
        return _UNKNOWN
    return (
        min(max(scale / excess_variance - 1, _WEAKEST), _STRONGEST)
        if excess_variance > 0
        else _STRONGEST
    )


def _shrink_to_prior(children_df: DataFrame, prior_weight: float) -> DataFrame:
    alpha = f"bad + {prior_weight}D * prior AS alpha"
    beta = f"labelled - bad + {prior_weight}D * (1 - prior) AS beta"
    return children_df.selectExpr("* EXCEPT (prior)", alpha, beta).selectExpr(
        "*", "alpha / (alpha + beta) AS bad_share"
    )
