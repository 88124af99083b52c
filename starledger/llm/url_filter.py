"""URL filtering by explicit rules, falling back to host reputation when no rule matches.

A host's bad-page rate has a beta prior centred on the rate of its registered domain. The domain's
prior is centred on its public suffix, and the suffix's on all labelled pages. The strength of each
prior is estimated from the variance between the members of its level (empirical Bayes).
A host is blocked when the lower bound of its posterior exceeds the threshold, so one bad page alone
does not block a host, while an unseen host inherits the poor reputation of a bad domain.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.llm.hosts import PUBLIC_SUFFIXES, sum_by_host_level, url_host, url_path
from starledger.llm.markup import extract_main_text
from starledger.llm.texts import collapse_whitespace, text_or_empty
from starledger.operators.joins import lookup
from starledger.sources.scratch import materialize

# Cap the prior strength (in pages) so that a host's own pages can always outweigh it.
_MAX_PRIOR_STRENGTH = 200
# When estimating a prior, members with more pages than this get roughly equal weight.
_SUFFICIENT_PAGES = 20
# The Jeffreys pseudocount for each outcome keeps every posterior away from 0 and 1.
_PSEUDOCOUNT = 0.5


class Rule(NamedTuple):
    """An allow or block rule for `host` and its subdomains, matching paths prefixed by `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class Policy:
    """Block a host if its bad-page rate exceeds `max_bad_share` at the given `credibility`."""

    max_bad_share: float = 0.5
    credibility: float = 0.95
    public_suffixes: Collection[str] = PUBLIC_SUFFIXES


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[Rule] = (),
    policy: Policy = Policy(),
) -> DataFrame:
    """Classify each row of `pages` (`page_id`, `url`) given labelled `outcomes` (`url`, `bad`).

    Returns `page_id`, `host`, `path`, `rule`, `verdict` and the columns of
    `compute_host_reputations`. The longest matching rule applies, and block wins ties. Null URLs
    and those without `://` map to the empty host and share its reputation.
    """
    parsed_urls = pages.select(
        "page_id", url_host("url").alias("host"), url_path("url").alias("path")
    )
    reputations = materialize(
        compute_host_reputations(parsed_urls, outcomes, policy), "reputations"
    )
    rule = _longest_matching_rule(rules)
    reputation_verdict = F.when(F.col("bad_share_low") > policy.max_bad_share, "block")
    return lookup(parsed_urls, reputations, ["host"], spread_by="page_id").select(
        *parsed_urls.columns,
        rule["name"].alias("rule"),
        F.coalesce(rule["verdict"], reputation_verdict, F.lit("allow")).alias(
            "verdict"
        ),
        *reputations.drop("host").columns,
    )


def compute_host_reputations(
    hosts: DataFrame, outcomes: DataFrame, policy: Policy = Policy()
) -> DataFrame:
    """Compute the posterior for each `host` in `hosts` or `outcomes`, ignoring null outcomes.

    Returns `host`, `labelled_pages`, `bad_pages`, the posterior mean `bad_share` and its lower
    bound `bad_share_low`.
    """
    counts = F.array(
        F.when(F.col("bad"), 1).otherwise(0), F.isnotnull("bad").cast("int")
    )
    observed = outcomes.select(url_host("url").alias("host"), counts.alias("counts"))
    zero_counts = hosts.select("host", F.lit([0, 0]).alias("counts"))
    levels = materialize(
        sum_by_host_level(observed.union(zero_counts), 2, policy.public_suffixes),
        "levels",
    )

    bad, labelled = _get_level_counts("host")
    totals = levels.agg(F.sum(bad), F.sum(labelled)).first()
    total_bad, total_labelled = (total or 0 for total in totals)
    global_rate = (total_bad + _PSEUDOCOUNT) / (total_labelled + 1)
    levels = levels.withColumns(
        {"share": F.lit(global_rate), "pages": F.lit(total_labelled + 1.0)}
    )
    strength = F.col("strength")
    for level, child in (("suffix", "domain"), ("domain", "host")):
        # Use a leave-one-out prior (siblings only) to avoid counting a member's own pages twice.
        sibling_bad, sibling_pages = (
            total - own
            for total, own in zip(_get_level_counts(level), _get_level_counts(child))
        )
        smoothed_rate = (sibling_bad + strength * F.col("share")) / (
            sibling_pages + strength
        )
        posterior = {"share": smoothed_rate, "pages": sibling_pages + strength}
        levels = _with_prior_strength(levels, level).withColumns(posterior)

    levels = _with_prior_strength(levels, "host")
    posteriors = levels.withColumns(
        {
            "alpha": bad + strength * F.col("share") + _PSEUDOCOUNT,
            "beta": labelled - bad + strength * (1 - F.col("share")) + _PSEUDOCOUNT,
        }
    )
    alpha, beta = F.col("alpha"), F.col("beta")
    return posteriors.select(
        "host",
        labelled.alias("labelled_pages"),
        bad.alias("bad_pages"),
        (alpha / (alpha + beta)).alias("bad_share"),
        beta_lower_bound(alpha, beta, policy.credibility).alias("bad_share_low"),
    )


def outcomes_from_labels(
    pages: DataFrame, docs: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return the `url` and `bad` flag of each page whose main text matches a labelled document.

    A text is bad if any of its copies is labelled with `quality` 0 or `toxic` 1. Empty texts and
    labels with both fields null provide no evidence.
    """
    is_bad = F.greatest(F.col("quality") == 0, F.col("toxic") == 1)
    doc_labels = labels.groupBy("doc_id").agg(F.max(is_bad).alias("bad"))
    doc_digests = docs.select(
        "doc_id", F.md5(F.trim(collapse_whitespace(text_or_empty()))).alias("digest")
    )
    digest_labels = (
        doc_digests.join(doc_labels, "doc_id")
        .groupBy("digest")
        .agg(F.max("bad").alias("bad"))
    )
    page_digests = materialize(
        pages.select("url", F.md5(extract_main_text("html")).alias("digest")), "pages"
    )
    non_empty_pages = page_digests.filter(F.col("digest") != F.md5(F.lit("")))
    return lookup(non_empty_pages, digest_labels, ["digest"], spread_by="url").select(
        "url", "bad"
    )


def beta_lower_bound(alpha: Column, beta: Column, credibility: float) -> Column:
    """Return the `1 - credibility` quantile of the Beta(`alpha`, `beta`) distribution.

    The density is integrated in log-odds space, where it is smooth and unimodal for all parameters.
    """

    @F.arrow_udf("double")
    def quantiles(alphas: pa.Array, betas: pa.Array) -> pa.Array:
        a = alphas.to_numpy()[:, None]
        b = betas.to_numpy()[:, None]
        step = np.sqrt(1 / a + 1 / b) / 10
        log_odds = np.log(a / b) + step * np.arange(-120, 121)
        log_density = a * log_odds - (a + b) * np.logaddexp(0, log_odds)
        mass = (
            np.exp(log_density - log_density.max(axis=1, keepdims=True))
            + np.finfo(float).eps
        )
        tail_mass = (1 - credibility) * mass.sum(axis=1, keepdims=True)
        steps_below = np.clip((tail_mass - mass.cumsum(axis=1)) / mass + 1, 0, 1).sum(
            axis=1
        )
        return pa.array(
            1 / (1 + np.exp(-log_odds[:, 0] - (steps_below - 0.5) * step[:, 0]))
        )

    return quantiles(alpha, beta)


def _get_level_counts(level: str) -> tuple[Column, Column]:
    """Return the bad and labelled page counts for a level."""
    return F.col(f"{level}_counts")[0], F.col(f"{level}_counts")[1]


def _with_prior_strength(levels: DataFrame, level: str) -> DataFrame:
    """Add the prior `strength` in pages, given the parent's rate `share` and sample size `pages`.

    With mean m, the bad count of n pages has variance n m (1 - m) (1 + (n - 1) / (strength + 1)).
    Uncertainty in m explains part of the overdispersion. The rest, estimated by the method of
    moments, is the dispersion between the members of the level.
    """
    bad, labelled = _get_level_counts(level)
    mean = F.col("share")
    uncertainty = 1 / (F.col("pages") + 1)
    binomial_var = labelled * mean * (1 - mean)
    excess_var = (bad - labelled * mean) ** 2 - binomial_var * (
        1 + (labelled - 1) * uncertainty
    )
    weight = 1 / (labelled + _SUFFICIENT_PAGES) ** 2
    members = levels.select(level, f"{level}_counts", "share", "pages").distinct()
    scale = F.sum(weight * binomial_var * (labelled - 1) * (1 - uncertainty))
    (estimate,) = members.agg(F.try_divide(F.sum(weight * excess_var), scale)).first()
    dispersion = min(max(estimate or 0.0, 1 / (_MAX_PRIOR_STRENGTH + 1)), 0.5)
    return levels.withColumn(
        "strength", 1 / (dispersion + (1 - dispersion) * uncertainty) - 1
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    def matches_url(rule: Column) -> Column:
        host_matches = F.concat(F.lit("."), "host").endswith(
            F.concat(F.lit("."), rule[1])
        )
        return host_matches & F.col("path").startswith(rule[2])

    def to_sort_key(rule: Column) -> Column:
        name = F.concat(rule[1], rule[2])
        return F.struct(F.length(name), rule[0].alias("verdict"), name.alias("name"))

    rule_array = F.lit([list(rule) for rule in rules]).cast("array<array<string>>")
    return F.array_max(F.transform(F.filter(rule_array, matches_url), to_sort_key))
