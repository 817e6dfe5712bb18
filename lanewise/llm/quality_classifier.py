"""Document quality scoring that combines a text classifier with host and path priors.

The model is hierarchical: each host's rate of good documents follows a beta distribution centred on
the corpus rate, and each path's rate follows one centred on its host's. Prior strengths are
estimated from the corpus by the method of moments, so a large site is dominated by its own data and
a sparse one is shrunk toward its parent. A document's prior is its site's leave-one-out posterior,
which is then updated with the classifier's log-likelihood ratio using Bayes' rule.

Site totals use map-side partial aggregation, so skewed hosts of any size are safe.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    lit,
    log,
    log1p,
    lower,
    regexp_extract,
    regexp_replace,
    struct,
    tanh,
    try_parse_url,
    xxhash64,
)

from lanewise.llm.frames import unwrap_rows
from lanewise.llm.quality_model import QualityModel
from lanewise.operators.skew import lookup_join
from lanewise.scratch import materialize, materialize_observing

# Bounds on prior strength, in pseudo-counts. The upper bound means no variance between sites.
_WEAKEST, _STRONGEST = 1.0, 1e9


class _ShrinkagePrior(NamedTuple):
    """The corpus-wide rate of good documents, and the prior strengths in pseudo-counts."""

    corpus_share: float
    host_strength: float
    path_strength: float

    def host_share(self, n: Column, n_good: Column) -> Column:
        return (n_good + self.host_strength * self.corpus_share) / (
            n + self.host_strength
        )

    def path_share(self, n: Column, n_good: Column, host_share: Column) -> Column:
        return (n_good + self.path_strength * host_share) / (n + self.path_strength)


def parse_host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Return a URL's host without "www." and its top-level directory, or nulls if malformed."""
    host, path = (try_parse_url(url, lit(part)) for part in ("HOST", "PATH"))
    return regexp_replace(lower(host), r"^www\.", ""), regexp_extract(
        path, "^/[^/]*/", 0
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    host: Column,
    path: Column,
    min_quality: float = 0.5,
) -> DataFrame:
    """Add `quality`, the posterior probability that a document is good, and a `kept` flag.

    Also adds `evidence`, the text's log-likelihood ratio, and `host_quality` and `path_quality`,
    the leave-one-out rates of good documents for its host and path. A null host or path forms its
    own group, and a null text is treated as empty. Every row counts toward its site regardless of
    its id. The `min_quality` threshold is inclusive.
    """
    rows = docs.select(
        struct("*").alias("row"),
        xxhash64(host).alias("host"),
        xxhash64(host, host.isNull(), path).alias("site"),
        model.evidence("text").alias("evidence"),
    )
    prob = _sigmoid(col("evidence") + model.prior_logit)
    # Scoring the texts twice is cheaper than materializing or shuffling them.
    sites, shrinkage = _fit_site_priors(
        rows.groupBy("host", "site").agg(
            count("*").alias("n"),
            F.sum(prob).alias("good"),
            F.sum(prob * prob).alias("squares"),
        )
    )
    host_share = shrinkage.host_share(col("host_n") - 1, col("host_good") - prob)
    path_share = shrinkage.path_share(col("n") - 1, col("good") - prob, host_share)
    # Round for determinism, since floating-point sums depend on the order of aggregation.
    quality = F.round(_sigmoid(col("evidence") + _logit(path_share)), 9)
    outputs = {
        "evidence": col("evidence"),
        "host_quality": F.round(host_share, 9),
        "path_quality": F.round(path_share, 9),
        "quality": quality,
        "kept": quality >= min_quality,
    }
    return unwrap_rows(lookup_join(rows, sites.drop("host"), "site"), outputs)


def _fit_site_priors(path_totals: DataFrame) -> tuple[DataFrame, _ShrinkagePrior]:
    """Return each path's totals joined to its host's, and the prior estimated from them."""
    sum_exprs = [F.sum(name).alias(name) for name in ("n", "good", "squares")]
    path_totals, corpus_totals = materialize_observing(path_totals, *sum_exprs)
    corpus_share = ((corpus_totals["good"] or 0) + 1) / ((corpus_totals["n"] or 0) + 2)
    host_totals = materialize(path_totals.groupBy("host").agg(*sum_exprs))
    host_lookup = host_totals.selectExpr("host", "n AS host_n", "good AS host_good")
    sites = materialize(lookup_join(path_totals, host_lookup, "host"))
    host_strength = _estimate_prior_strength(
        host_totals, lit(corpus_totals["n"]), lit(corpus_totals["good"])
    )
    path_strength = _estimate_prior_strength(sites, col("host_n"), col("host_good"))
    return sites, _ShrinkagePrior(corpus_share, host_strength, path_strength)


def _estimate_prior_strength(
    groups: DataFrame, parent_n: Column, parent_good: Column
) -> float:
    """Estimate the ratio of within-group to between-sibling variance by the method of moments."""
    n, n_good = col("n"), col("good")
    sums = groups.agg(
        F.sum(col("squares") - n_good * n_good / n).alias("within"),
        F.sum(n - 1).alias("within_freedom"),
        F.sum(n * (n_good / n - parent_good / parent_n) ** 2).alias("between"),
        F.sum(1 - n / parent_n).alias("between_freedom"),
        F.sum(n * (1 - n / parent_n)).alias("weight"),
    ).first()
    if not sums.weight or not sums.within_freedom:
        return _STRONGEST
    within_var = sums.within / sums.within_freedom
    between_var = (sums.between - sums.between_freedom * within_var) / sums.weight
    return (
        min(max(within_var / between_var, _WEAKEST), _STRONGEST)
        if between_var > 0
        else _STRONGEST
    )


def _sigmoid(logit: Column) -> Column:
    return (1 + tanh(logit / 2)) / 2


def _logit(prob: Column) -> Column:
    clipped = least(greatest(prob, lit(1e-12)), lit(1 - 1e-12))
    return log(clipped) - log1p(-clipped)
