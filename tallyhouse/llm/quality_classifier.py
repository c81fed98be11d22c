"""Document quality scoring that combines a text classifier with priors from other documents on the same site.

A classifier predicts the probability that each text is high quality. The probabilities are pooled by empirical Bayes:
a host's rate is shrunk toward the corpus rate, and a path's toward its host's, more strongly the less the sites at that
level vary. The path rate then replaces the corpus rate as the document's prior.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import (
    checkpoint,
    checkpoint_with_metrics,
    materialize_as_parquet,
)
from tallyhouse.joins import Lookup
from tallyhouse.llm.text_features import FEATURES, AdditiveModel, text_features
from tallyhouse.operators.sampling import sample_exact

TRAINING_ROWS = 50_000
THRESHOLD = 0.5

# Bounds on the prior weight, in documents, so that no site's rate reaches 0 or 1 and no site's data is fully ignored.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1e6

_MAX_LOG_ODDS = 20.0


def extract_host_and_path(url: Column) -> tuple[Column, Column]:
    """Return a URL's lowercase host, without ``www.``, and its first directory. Both are null for an invalid URL."""
    host = F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")
    return host, F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)/", 1)


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    training_rows: int = TRAINING_ROWS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return ``doc_id, host, path``, the ``pool_by_site`` columns and ``kept`` (``score >= threshold``) for each row.

    The classifier is trained on at most ``training_rows`` documents, sampled by id hash, whose ``quality`` in
    ``labels`` is 0 or 1; multiple labels for one document are averaged. Site rates are computed over all documents.
    With no labels, every score is 0.5.

    Null text is treated as empty, a null id has no label, and duplicate rows are counted separately. Other columns
    are dropped, and empty input gives an empty result.
    """
    featurized = docs.select(
        "doc_id",
        host.alias("host"),
        path.alias("path"),
        text_features(F.col("text")).alias("all"),
    )
    features = materialize_as_parquet(
        featurized.select("doc_id", "host", "path", "all.*")
    )
    targets = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    examples = (
        features.join(targets, "doc_id")
        .groupBy("doc_id")
        .agg(F.min(F.struct(*FEATURES, "label")).alias("one"))
    )
    sample = sample_exact(
        checkpoint(examples.select("doc_id", "one.*")), ["doc_id"], training_rows
    )
    model = AdditiveModel.fit(sample.toArrow().sort_by("doc_id"))
    pooled = pool_by_site(
        features.select("doc_id", "host", "path", model.log_odds().alias("log_odds"))
    )
    return pooled.withColumn("kept", F.col("score") >= threshold)


def pool_by_site(predictions: DataFrame) -> DataFrame:
    """Compute four probabilities of high quality from ``doc_id, host, path`` and any classifier's ``log_odds``.

    ``text_score`` is the classifier's probability. ``host_rate`` and ``path_rate`` are leave-one-out posterior means,
    so that no text is counted twice; a site's only document gets the rate of the parent level. ``score`` is the text's
    likelihood ratio applied to ``path_rate``. A null host or path is treated as a regular site.
    """
    log_odds = F.least(
        F.greatest("log_odds", F.lit(-_MAX_LOG_ODDS)), F.lit(_MAX_LOG_ODDS)
    )
    text_score = F.col("text_score")
    scored, metrics = checkpoint_with_metrics(
        predictions.select(
            "doc_id", "host", "path", _sigmoid(log_odds).alias("text_score")
        ),
        rate=F.coalesce(F.avg(text_score), F.lit(0.5)),
        squares=F.sum(text_score * text_score),
    )
    paths = Lookup.of(
        scored.groupBy("host", "path").agg(
            F.count("*").alias("path_n"), F.sum(text_score).alias("path_sum")
        )
    )
    hosts = Lookup.of(
        paths.table.groupBy("host").agg(
            F.sum("path_n").alias("host_n"),
            F.sum("path_sum").alias("host_sum"),
            F.count("*").alias("paths"),
            F.sum(F.pow("path_n", 2)).alias("size_squares"),
            F.sum(F.pow("path_sum", 2) / F.col("path_n")).alias("path_squares"),
        )
    )
    host_weight, path_weight = _estimate_prior_weights(
        hosts.table, metrics["rate"], metrics["squares"]
    )

    def posterior_mean(
        total: Column, n: Column, prior: Column, weight: float
    ) -> Column:
        return (F.least(F.greatest(total, F.lit(0.0)), n) + prior * weight) / (
            n + weight
        )

    rate = F.lit(metrics["rate"])
    host_n, host_sum, path_n, path_sum = map(
        F.col, ["host_n", "host_sum", "path_n", "path_sum"]
    )
    other_paths_rate = posterior_mean(
        host_sum - path_sum, host_n - path_n, rate, host_weight
    )
    # A path's documents are also evidence about its host, and count for more when the other paths have less data.
    effective_weight = 1 / (1 / path_weight + 1 / (host_weight + host_n - path_n))
    joined = hosts.join_onto(
        paths.join_onto(scored, ["host", "path"], null_safe=True),
        ["host"],
        null_safe=True,
    )
    with_rates = joined.select(
        *scored.columns,
        posterior_mean(host_sum - text_score, host_n - 1, rate, host_weight).alias(
            "host_rate"
        ),
        posterior_mean(
            path_sum - text_score, path_n - 1, other_paths_rate, effective_weight
        ).alias("path_rate"),
    )
    positive = text_score * F.col("path_rate") / rate
    negative = (1 - text_score) * (1 - F.col("path_rate")) / (1 - rate)
    return with_rates.withColumn("score", positive / (positive + negative))


def _estimate_prior_weights(
    hosts: DataFrame, rate: float, sum_squares: float | None
) -> tuple[float, float]:
    """Estimate the host and path prior weights as equivalent sample sizes.

    A nested ANOVA estimates the variance of the true rates between hosts, and between paths within a host.
    A beta prior with mean m and variance v has an equivalent sample size of m (1 - m) / v - 1 documents.
    """
    sums = hosts.selectExpr(
        "count(*) AS hosts",
        "sum(paths) AS paths",
        "sum(host_n) AS n",
        "sum(path_squares) AS by_path",
        "sum(host_sum * host_sum / host_n) AS by_host",
        "sum(size_squares / host_n) AS paths_in_hosts",
        "sum(size_squares) / sum(host_n) AS paths_in_all",
        "sum(pow(host_n, 2)) / sum(host_n) AS hosts_in_all",
    ).first()
    if not sums.hosts:
        return _STRONGEST_PRIOR, _STRONGEST_PRIOR

    def variance(excess: float, scale: float) -> float:
        return max(excess / scale, 0.0) if scale > 1e-9 else 0.0

    error_var = variance(sum_squares - sums.by_path, sums.n - sums.paths)
    path_var = variance(
        sums.by_path - sums.by_host - (sums.paths - sums.hosts) * error_var,
        sums.n - sums.paths_in_hosts,
    )
    explained = (sums.hosts - 1) * error_var + (
        sums.paths_in_hosts - sums.paths_in_all
    ) * path_var
    host_var = variance(
        sums.by_host - sums.n * rate**2 - explained, sums.n - sums.hosts_in_all
    )

    def to_prior_weight(prior_var: float) -> float:
        sample_size = (
            rate * (1 - rate) / prior_var - 1 if prior_var else _STRONGEST_PRIOR
        )
        return min(max(sample_size, _WEAKEST_PRIOR), _STRONGEST_PRIOR)

    return to_prior_weight(host_var), to_prior_weight(path_var)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
