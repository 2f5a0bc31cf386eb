"""URL filtering by explicit rules and empirical-Bayes host reputation, using only built-in Spark operations.

The good-page rate follows a hierarchical beta model: each suffix's rate is distributed around the global
rate, each registered domain's around its suffix's, and each host's around its domain's. The dispersion at
each level is estimated from the labels. Hosts with few labels are therefore shrunk towards their parent's
rate, while hosts with many are scored mostly on their own labels.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bestiary.llm.frames import broadcast_if_small
from bestiary.operators.joins import join_on_values
from bestiary.sources.scratch import materialize, materialize_with_metrics

# Common two-label public suffixes. For all other hosts, the suffix is the last DNS label.
MULTI_LABEL_SUFFIXES = (
    "ac.jp",
    "ac.uk",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "com.tw",
    "edu.au",
    "gov.uk",
    "net.au",
    "org.au",
    "org.uk",
)
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_LEVELS = ("suffix", "domain", "site")
# Prior strength as a pseudo-count of pages: minimum, default (when it can't be estimated) and maximum.
_WEAKEST_PRIOR = 2.0
_USUAL_PRIOR = 10.0
_STRONGEST_PRIOR = 200.0


class Rule(NamedTuple):
    """Applies `verdict` ("allow" or "block") to URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str


def classify_urls(
    pages: DataFrame,
    labelled_pages: DataFrame,
    rules: Sequence[Rule] = (),
    *,
    min_good_rate: float = 0.5,
    **model_kwargs,
) -> DataFrame:
    """Return (page_id, host, path, rule, verdict, good_rate, upper_bound) for each row of `pages` (page_id, url).

    The longest matching rule applies, with ties broken by the longer host and then in favour of "block".
    If no rule matches, a page is blocked when the upper bound of its host's good-page rate is below
    `min_good_rate`, so missing labels alone never block a page. `labelled_pages` and `model_kwargs` are
    passed to `host_reputation`.

    The host is the text from the first `://` to the next `/`, `?` or `#`, with ASCII letters lowercased. The
    path follows it, up to `?` or `#`. Both are empty if the URL is null or has no `://`. Duplicate rows and
    rows with a null id are classified normally, URL length is unlimited, and empty input gives empty output.
    """
    reputation = host_reputation(pages, labelled_pages, **model_kwargs).select(
        "host", "good_rate", "upper_bound"
    )
    parsed_urls = pages.select(
        "page_id", _extract_host().alias("host"), _extract_url_part(2).alias("path")
    )
    scored = join_on_values(
        parsed_urls, broadcast_if_small(reputation), ["host"]
    ).withColumn("fit", _longest_matching_rule(rules))
    reputation_verdict = F.when(
        F.col("upper_bound") < min_good_rate, "block"
    ).otherwise("allow")
    verdict = F.coalesce("fit.verdict", reputation_verdict).alias("verdict")
    return scored.select(
        "page_id", "host", "path", "fit.rule", verdict, "good_rate", "upper_bound"
    )


def host_reputation(
    pages: DataFrame,
    labelled_pages: DataFrame,
    *,
    deviations: float = 1.645,
    long_suffixes: Sequence[str] = MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """Return (host, domain, suffix, good_rate, upper_bound) for the host of every `url` in either DataFrame.

    `labelled_pages` has columns (url, good), where a null `good` means unlabelled. `good_rate` is the posterior
    mean, and `upper_bound` is `deviations` posterior standard deviations above it. Labels are pooled across
    hosts that differ only in user info, port or a trailing dot. To avoid double-counting labels, each
    level's update excludes the subgroup that the next level uses.
    """
    observations = labelled_pages.selectExpr(
        "url", "boolean(good) AS good"
    ).unionByName(pages.select("url"), True)
    count_exprs = F.expr("count(good) AS labels"), F.expr("count_if(good) AS good")
    hosts = _with_domain_hierarchy(
        observations.groupBy(_extract_host().alias("host")).agg(*count_exprs),
        long_suffixes,
    )
    hosts, total_labels, total_good = materialize_with_metrics(
        hosts, "coalesce(sum(labels), 0)", "coalesce(sum(good), 0)"
    )

    estimates = hosts.select(
        "host", *_LEVELS, F.lit(0.5).alias("good_rate"), F.lit(2.0).alias("evidence")
    )
    parent_label_count = F.lit(total_labels)
    parent_good_count = F.lit(total_good)
    for depth, level in enumerate(_LEVELS):
        sum_exprs = F.expr("sum(labels) AS labels"), F.expr("sum(good) AS good")
        group_keys = _LEVELS[: depth + 1]
        groups = materialize(hosts.groupBy(*group_keys).agg(*sum_exprs))
        estimates = join_on_values(
            estimates,
            groups.selectExpr(*group_keys, f"struct(labels, good) AS of_{level}"),
            group_keys,
        )
        label_count = F.col(f"of_{level}.labels")
        good_count = F.col(f"of_{level}.good")
        estimates = _update_posterior(
            estimates, parent_label_count - label_count, parent_good_count - good_count
        )
        # A group's uncertainty combines the uncertainty of its parent's rate with the between-group variance.
        prior_strength = _estimate_prior_strength(groups, _LEVELS[:depth])
        estimates = estimates.withColumn(
            "evidence", 1 / (1 / F.col("evidence") + 1 / prior_strength)
        )
        parent_label_count = label_count
        parent_good_count = good_count
    stddev = F.expr("sqrt(good_rate * (1 - good_rate) / (evidence + 1))")
    upper_bound = F.least(F.col("good_rate") + deviations * stddev, F.lit(1.0)).alias(
        "upper_bound"
    )
    return _update_posterior(estimates, parent_label_count, parent_good_count).select(
        "host", "domain", "suffix", "good_rate", upper_bound
    )


def _update_posterior(
    estimates: DataFrame, label_count: Column, good_count: Column
) -> DataFrame:
    """Update the beta posterior (good_rate, evidence) with `label_count` pages, of which `good_count` are good."""
    evidence = F.col("evidence") + label_count
    return estimates.withColumns(
        {
            "good_rate": (F.expr("good_rate * evidence") + good_count) / evidence,
            "evidence": evidence,
        }
    )


def _estimate_prior_strength(groups: DataFrame, parent_keys: Sequence[str]) -> float:
    """Estimate the prior's alpha + beta from the dispersion of `groups` around their parents, using ANOVA."""
    parent_stats = (
        groups.filter("labels > 0")
        .groupBy(*parent_keys)
        .agg(
            F.expr("count(*) AS members"),
            F.expr("sum(labels) AS labels"),
            F.expr("sum(good) AS good"),
            F.expr("sum(pow(good, 2) / labels) AS explained"),
            F.expr("sum(pow(labels, 2)) AS squared_labels"),
        )
    )
    mean_sq_within, mean_sq_between, effective_group_size = parent_stats.selectExpr(
        "try_divide(sum(good - explained), sum(labels - members))",
        "try_divide(sum(explained - pow(good, 2) / labels), sum(members - 1))",
        "try_divide(sum(labels - squared_labels / labels), sum(members - 1))",
    ).first()
    if mean_sq_within is None or mean_sq_between is None:
        return _USUAL_PRIOR
    if mean_sq_between <= mean_sq_within:
        return _STRONGEST_PRIOR
    return min(
        max(
            round(
                mean_sq_within
                * effective_group_size
                / (mean_sq_between - mean_sq_within),
                6,
            ),
            _WEAKEST_PRIOR,
        ),
        _STRONGEST_PRIOR,
    )


def _with_domain_hierarchy(hosts: DataFrame, long_suffixes: Sequence[str]) -> DataFrame:
    """Add `site`, registered `domain` and `suffix` columns. An IP address is treated as its own domain."""
    site = F.regexp_replace(F.substring_index("host", "@", -1), r"\.?(:[0-9]*)?\z", "")

    def last_dns_labels(n: int) -> Column:
        return F.substring_index("site", ".", -n)

    is_ip_address = F.col("site").rlike(r"^(\[|[0-9.]+$)")
    has_long_suffix = last_dns_labels(2).isin(list(long_suffixes))
    return hosts.withColumn("site", site).withColumns(
        {
            "domain": F.when(is_ip_address, F.col("site"))
            .when(has_long_suffix, last_dns_labels(3))
            .otherwise(last_dns_labels(2)),
            "suffix": F.when(is_ip_address, "")
            .when(has_long_suffix, last_dns_labels(2))
            .otherwise(last_dns_labels(1)),
        }
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    def match_rule(rule: Rule) -> Column:
        host_matches = (F.col("host") == rule.host) | F.col("host").endswith(
            f".{rule.host}"
        )
        result = F.struct(
            F.lit(rule.host + rule.path).alias("rule"),
            F.lit(rule.verdict).alias("verdict"),
        )
        return F.when(host_matches & F.col("path").startswith(rule.path), result)

    ranked_rules = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        reverse=True,
    )
    return F.coalesce(
        *map(match_rule, ranked_rules),
        F.lit(None).cast("struct<rule string, verdict string>"),
    )


def _extract_host() -> Column:
    return F.translate(
        _extract_url_part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )


def _extract_url_part(group: int) -> Column:
    return F.coalesce(F.regexp_extract("url", _HOST_AND_PATH, group), F.lit(""))
