"""Document quality from the text and from the site that it comes from.

A logistic model on text statistics gives each document a probability of being
good. Averages of these probabilities describe hosts and the paths below them.
Small hosts say little by themselves, so each average is shrunk towards the level
above it: paths towards their host, hosts towards the whole corpus. How strongly
follows from how much hosts differ beyond chance. The final probability combines
the text with what the other documents of its path lead one to expect.

NULL and empty texts are judged by their all-zero statistics. A NULL host or path
is a value of its own. A document alone on its path is judged as its host
suggests. Without labelled documents of both kinds every probability is 0.5, and
all documents are kept.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlens.llm.labelled import MAX_FIT_ROWS, labelled_sample
from matchlens.llm.text_stats import shape_features, text_statistics
from matchlens.workspace import materialize

KEEP_FROM = 0.5
_NEAR_0, _NEAR_1 = 1e-6, 1 - 1e-6


def _features(stats: Column) -> dict[str, Column]:
    """Ratios, and their square roots, in which small shares of junk stand out."""
    ratios = shape_features(stats)
    return ratios | {f"root_{k}": F.sqrt(c) for k, c in ratios.items()}


def fit_evidence(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_FIT_ROWS) -> dict[str, float]:
    """Weights of the logistic model for ``quality = 1``, fitted on at most ``max_rows`` labelled documents."""
    sample = labelled_sample(docs, labels, "quality", max_rows).select("label", text_statistics(F.col("text")).alias("s"))
    features = _features(F.col("s"))
    rows = sample.select("label", *[c.alias(k) for k, c in features.items()])
    rows = materialize(VectorAssembler(inputCols=list(features), outputCol="features").transform(rows).select("label", "features"), "evidence")
    if rows.select("label").distinct().count() < 2:
        return {}
    # Both kinds weigh the same, so that the cut at one half does not lean towards the more frequent one.
    n, good = rows.agg(F.count("*"), F.sum("label")).first()
    weighted = rows.withColumn("weight", F.when(F.col("label") == 1, n / (2 * good)).otherwise(n / (2 * (n - good))))
    model = LogisticRegression(regParam=0.001, weightCol="weight").fit(weighted)
    return {"": float(model.intercept), **dict(zip(features, map(float, model.coefficients)))}


def evidence(text: Column, weights: dict[str, float]) -> Column:
    """Probability that a text is good."""
    if not weights:
        return F.lit(0.5)
    features = _features(text_statistics(text))
    return F.greatest(F.lit(_NEAR_0), F.least(F.lit(_NEAR_1), 1 / (1 + F.exp(-sum((w * features[k] for k, w in weights.items() if k), F.lit(weights[""]))))))


def _log_odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def site_rates(scored: DataFrame) -> DataFrame:
    """``(host, path, host_sum, host_n, path_sum, path_n, overall, pull)`` for each path.

    ``pull`` is the number of documents as which the level above counts: the
    variance within hosts over that between them, by the method of moments.
    """
    paths = scored.groupBy("host", "path").agg(F.sum("p").alias("path_sum"), F.count("*").alias("path_n"), F.sum(F.col("p") * F.col("p")).alias("squares"))
    paths = materialize(paths, "paths")
    hosts = materialize(paths.groupBy("host").agg(F.sum("path_sum").alias("host_sum"), F.sum("path_n").alias("host_n"), F.sum("squares").alias("squares")), "hosts")
    n, total, squares, explained, hosts_n, n_squared = hosts.agg(
        F.sum("host_n"), F.sum("host_sum"), F.sum("squares"), F.sum(F.col("host_sum") ** 2 / F.col("host_n")), F.count("*"), F.sum(F.col("host_n").cast("double") ** 2)).first()
    n = n or 0
    overall = total / n if n else 0.5
    within = (squares - explained) / max(n - hosts_n, 1) if n else 0.0
    spread = n - n_squared / n if n else 0.0
    between = max(((explained - n * overall**2) - (hosts_n - 1) * within) / spread, 0.0) if spread > 0 else 0.0
    pull = max(1.0, min(within / between, 1e6)) if between > 0 else 1e6
    joined = paths.drop("squares").alias("a").join(hosts.drop("squares").alias("b"), F.col("a.host").eqNullSafe(F.col("b.host")))
    return joined.select("a.host", "path", "host_sum", "host_n", "path_sum", "path_n", F.lit(overall).alias("overall"), F.lit(float(pull)).alias("pull"))


def judge_with_site(docs: DataFrame, weights: dict[str, float], host: Column, path: Column, keep_from: float = KEEP_FROM) -> DataFrame:
    """``(doc_id, text_score, host_rate, path_rate, score, kept)`` for every row of ``docs``."""
    scored = materialize(docs.select("doc_id", host.alias("host"), path.alias("path"), evidence(F.col("text"), weights).alias("p")), "text-scores")
    rates = materialize(site_rates(scored), "site-rates")
    joined = scored.join(rates.withColumnsRenamed({"host": "of_host", "path": "of_path"}), F.col("host").eqNullSafe(F.col("of_host")) & F.col("path").eqNullSafe(F.col("of_path")))
    # A document does not testify for itself: its own share is taken out of both averages.
    pulled = lambda level, above: (F.col(f"{level}_sum") - F.col("p") + F.col("pull") * above) / (F.col(f"{level}_n") - 1 + F.col("pull"))
    inside = lambda p: F.greatest(F.lit(_NEAR_0), F.least(F.lit(_NEAR_1), p))
    return (
        joined.withColumn("host_rate", inside(pulled("host", F.col("overall"))))
        .withColumn("path_rate", inside(pulled("path", F.col("host_rate"))))
        .withColumn("score", 1 / (1 + F.exp(-(_log_odds(F.col("p")) + _log_odds(F.col("path_rate")) - _log_odds(inside(F.col("overall")))))))
        .select("doc_id", F.col("p").alias("text_score"), "host_rate", "path_rate", "score", (F.col("score") >= keep_from).alias("kept"))
    )
