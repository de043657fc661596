"""Sampling, splitting, scaling, feature tables, model training and the configured run."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.ml import Estimator
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens import schemas
from matchlens.jobs import common
from matchlens.jobs.io_jobs import attach_predictions
from matchlens.models import configs, scaling, selection, trainers
from matchlens.models.assemble import assemble
from matchlens.models.evaluation import mae_by_split
from matchlens.operators import sampling
from matchlens.operators.stats import correlation_long
from matchlens.plans import cleaning, features, pipelines
from matchlens.sources import files
from matchlens.sources.curation import is_good, latest_per_key
from matchlens.sources.tables import read_table
from matchlens.workspace import materialize, new_folder

SEED = 156
SAMPLE_ROWS = 500_000
MATCH_FRACTION = 0.1
VALID_SHARE = 0.1
FEATURES = schemas.NUMERIC_COLUMNS


def sample_exact_rows(spark: SparkSession, data_dir: str, n: int = SAMPLE_ROWS, seed: int = SEED) -> DataFrame:
    """Exactly ``min(n, rows)`` curated rows chosen by seeded hashes of ``Id``."""
    return sampling.sample_exact(common.curated(spark, data_dir), n, seed, "Id")


def sample_whole_matches(spark: SparkSession, data_dir: str, fraction: float = MATCH_FRACTION,
                         seed: int = SEED) -> DataFrame:
    """Every curated row of the matches chosen with probability ``fraction``."""
    return sampling.sample_groups(common.curated(spark, data_dir), fraction, seed, "matchId")


def _split(df: DataFrame, seed: int = SEED, mode: str = "match") -> DataFrame:
    """90/10 split by whole match (or by row) of a table written once first.

    The split reads its input several times (counts, hash histogram, join
    back), so the input is materialised rather than recomputed from the raw
    table each time.
    """
    rows = materialize(df, "split-input")
    return sampling.split_by_key(rows, seed, key="matchId", by_group=(mode == "match"), row_key="Id")


def train_valid_split(spark: SparkSession, data_dir: str, seed: int = SEED, mode: str = "match") -> DataFrame:
    """Seeded 90/10 split of complete rows by whole match (or by row)."""
    return _split(common.complete(spark, data_dir).select("Id", "matchId"), seed, mode)


def assembled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete rows as keys, the 24 numeric features in table order, and the label."""
    return assemble(common.complete(spark, data_dir), FEATURES, schemas.LABEL)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys, feature array and label of each complete row."""
    return assembled(spark, data_dir)


ASSEMBLE_FEATURES_SQL = f"""
SELECT Id, matchId, groupId, [{', '.join(f'CAST({c} AS DOUBLE)' for c in FEATURES)}] AS features,
       winPlacePerc AS label
FROM ({common.COMPLETE_ROWS_SQL}) c
"""


def _split_assembled(spark: SparkSession, data_dir: str, seed: int = SEED, mode: str = "match") -> DataFrame:
    """Assembled rows with their split, written once: every model query reads them several times."""
    return materialize(_split(assembled(spark, data_dir), seed, mode), "assembled-split")


def minmax_scale(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Scale the 24 features with bounds fitted on training rows; long output for train, valid and score rows."""
    rows = _split(common.complete(spark, data_dir).select("Id", "matchId", *FEATURES), seed)
    bounds = scaling.fit_minmax(rows.where(F.col("split") == "train"), FEATURES)
    scaling.save_bounds(spark, bounds, new_folder(spark, "minmax-bounds"))
    scoring = read_table(spark, data_dir, "scoring_players").select("Id", *FEATURES).withColumn("split", F.lit("score"))
    both = rows.select("Id", *FEATURES, "split").unionByName(scoring)
    scaled = scaling.apply_minmax(both, bounds)
    return scaled.select(
        F.col("split").alias("source"), "Id",
        F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in FEATURES])),
    )


def _train_valid(spark: SparkSession, data_dir: str, seed: int = SEED, mode: str = "match"):
    rows = _split_assembled(spark, data_dir, seed, mode)
    return rows, rows.where(F.col("split") == "train"), rows.where(F.col("split") == "valid")


def boosted_regression(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Squared-loss boosted trees (1,000 of depth 6) fitted on training rows; predictions for validation rows."""
    rows, _, valid = _train_valid(spark, data_dir, seed)
    return trainers.predict(trainers.fit_boosted(rows), valid)


def boosted_early_stopping(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Absolute-error boosting with patience ten; train and validation error per round."""
    rows = _split_assembled(spark, data_dir, seed)
    return trainers.curve_table(spark, trainers.fit_boosted(rows, trainers.EARLY_STOPPING_PRESET))


def forest_regression(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """A random forest of five depth-3 trees; predictions for validation rows."""
    _, train, valid = _train_valid(spark, data_dir, seed)
    model = trainers.fit_forest(train, trainers.FOREST_PRESET)
    return trainers.predict(model, valid)


def _scoring_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return assemble(read_table(spark, data_dir, "scoring_players"), FEATURES, None, keys=["Id"], fill_missing=0.0)


def explain_predictions(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """How much each feature raised or lowered the boosted model's prediction for every scoring row."""
    model = trainers.fit_boosted(_split_assembled(spark, data_dir, seed))
    return model.explain(_scoring_vectors(spark, data_dir)).drop("features")


def predict_batch(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Predictions of the boosted model for training, validation and scoring rows."""
    rows = _split_assembled(spark, data_dir, seed)
    model = trainers.fit_boosted(rows)
    scoring = _scoring_vectors(spark, data_dir)
    scored = trainers.predict(model, rows, ("Id", "split")).unionByName(
        trainers.predict(model, scoring.withColumn("split", F.lit("score")), ("Id", "split"))
    )
    return scored.select("Id", "split", "prediction")


def fit_and_evaluate(spark: SparkSession, data_dir: str, seed: int = SEED, is_expm1: bool = False,
                     regressor: Estimator | None = None) -> DataFrame:
    """Fit any ``pyspark.ml`` regressor (a forest by default), optionally on log(1 + label), and report MAE per split."""
    rows, train, _ = _train_valid(spark, data_dir, seed)
    fit_rows = train.withColumn("label", F.log1p("label")) if is_expm1 else train
    regressor = regressor or RandomForestRegressor(numTrees=20, maxDepth=8, seed=seed)
    columns = {regressor.featuresCol: "vector", regressor.labelCol: "label", regressor.predictionCol: "prediction"}
    model = regressor.fit(trainers._vectors(fit_rows), columns)
    scored = model.transform(trainers._vectors(rows))
    if is_expm1:
        scored = scored.withColumn("prediction", F.expm1("prediction"))
    return mae_by_split(scored)


def feature_importance(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Gain share and split count per feature of the early-stopping boosted model."""
    model = trainers.fit_boosted(_split_assembled(spark, data_dir, seed), trainers.EARLY_STOPPING_PRESET)
    return trainers.feature_importance(spark, model, FEATURES)


def top_bottom_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest and ten smallest OLS coefficients on min-max scaled features."""
    rows = materialize(assembled(spark, data_dir), "assembled")
    wide = rows.select("label", *[F.col("features")[i].alias(c) for i, c in enumerate(FEATURES)])
    bounds = scaling.fit_minmax(wide, FEATURES)
    scaled = scaling.apply_minmax(wide, bounds).select(F.array(*FEATURES).alias("features"), "label")
    constant = [lo is None or lo == hi for lo, hi in (bounds[c] for c in FEATURES)]
    coefs = trainers.linear_coefficients(scaled, FEATURES, constant)
    return trainers.top_bottom(spark, coefs)


def tier_classifier(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """L2 logistic classifier of the superior tier; probability and class for validation rows."""
    rows, train, valid = _train_valid(spark, data_dir, seed)
    tier = (F.col("label") > features.SUPERIOR_CUT).cast("double")
    model = trainers.fit_logistic(train.withColumn("superior", tier), "superior")
    return trainers.class_probability(model, valid)


def sequential_selection(spark: SparkSession, data_dir: str, seed: int = SEED, keep: int = 5, direction: str = "backward") -> DataFrame:
    """Greedy selection of five of the 24 features by five-fold accuracy for the superior tier."""
    labelled = assembled(spark, data_dir).select(
        "features",
        (F.col("label") > features.SUPERIOR_CUT).cast("double").alias("label"),
        F.pmod(sampling.seeded_hash("Id", seed), F.lit(5)).cast("int").alias("fold"),
    )
    steps = selection.select_features(materialize(labelled, "selection-input"), FEATURES, keep, direction=direction)
    return spark.createDataFrame(steps, "step int, n_features int, changed string, accuracy double, features string")


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full training table: keys, 156 features and the label."""
    return pipelines.training_features(common.curated_written(spark, data_dir))


def scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 156 features for every scoring row."""
    return pipelines.scoring_features(read_table(spark, data_dir, "scoring_players"))


def compact_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The compact training table: keys, 43 features and the label."""
    return pipelines.compact_features(common.curated_written(spark, data_dir))


def exploration_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 46-column exploration table with skill tiers."""
    return pipelines.exploration_features(common.curated_written(spark, data_dir))


def compact_boosted_run(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Early-stopping boosting on the compact features split by row; MAE per split.

    Also writes the correlation matrix of the derived features and the
    feature importance report to a run folder.
    """
    names = pipelines.compact_feature_names(False)
    table = materialize(pipelines.compact_features(common.curated(spark, data_dir)), "compact-features")
    folder = new_folder(spark, "compact-run")
    derived = [c for c in pipelines.COMPACT_DERIVED if c not in ("solo", "duo", "squad", "event")]
    correlation_long(table, derived + [schemas.LABEL]).write.parquet(f"{folder}/derived_corr")
    rows = sampling.split_by_key(assemble(table, names, schemas.LABEL), seed, by_group=False)
    rows = materialize(rows, "compact-split")
    model = trainers.fit_boosted(rows, trainers.EARLY_STOPPING_PRESET)
    trainers.feature_importance(spark, model, names).write.parquet(f"{folder}/importance")
    return mae_by_split(model.transform(rows))


def run_config_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each configuration's parameters, parsed as numbers where possible, with trainer support."""
    return configs.config_params(read_table(spark, data_dir, "run_configs"))


RUN_CONFIG_PARAMS_SQL = """
SELECT config_name, model_family, p.name AS param, p.value AS value,
  CASE WHEN regexp_full_match(trim(p.value), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
       THEN CAST(trim(p.value) AS DOUBLE) END AS number,
  (model_family = 'boosted_trees' AND p.name IN ('n_trees', 'learning_rate', 'max_depth', 'min_rows_per_leaf',
       'min_child_weight', 'min_rows_to_split', 'num_leaves', 'l1', 'l2', 'row_fraction', 'column_fraction', 'seed'))
  OR (model_family = 'random_forest' AND (p.name IN ('n_trees', 'max_depth', 'row_fraction', 'column_fraction', 'seed')
       OR p.name = 'min_rows_to_split' AND TRY_CAST(p.value AS DOUBLE) <= 2)) AS supported
FROM (SELECT config_name, model_family, unnest(params) AS p FROM run_configs) x
"""

# The configuration the registered run uses.
DEFAULT_RUN = "forest_small"


def _run_tables(spark: SparkSession, data_dir: str, text: bool) -> tuple[list[str], DataFrame, DataFrame]:
    """Feature names, labelled rows and scoring rows of a run, with or without feature building (``text``)."""
    scoring = read_table(spark, data_dir, "scoring_players")
    if text:
        return pipelines.full_feature_names(False), pipelines.training_features(common.curated(spark, data_dir)), pipelines.scoring_features(scoring)
    return FEATURES, common.complete(spark, data_dir), scoring


def train_and_submit(spark: SparkSession, data_dir: str, config_name: str = DEFAULT_RUN,
                     seed: int = SEED) -> DataFrame:
    """Configured run from the raw tables to a prediction file; returns one prediction per template row.

    Reports (unsupported parameters, MAE per split, importance and
    coefficients when switched on) and the prediction CSV are written to a
    fresh run folder.
    """
    config = configs.read_config(read_table(spark, data_dir, "run_configs"), config_name)
    folder = new_folder(spark, f"run-{config.name}")
    names, train_table, score_table = _run_tables(spark, data_dir, config.text)
    rows = _split(train_table.select("Id", "matchId", "groupId", *names, schemas.LABEL), seed)
    score = score_table.select("Id", "matchId", "groupId", *names).withColumn("split", F.lit("score"))
    if config.scaling or config.coefficient:
        bounds = scaling.fit_minmax(rows.where(F.col("split") == "train"), names)
    if config.scaling:
        scaling.save_bounds(spark, bounds, f"{folder}/scaler")
        rows, score = scaling.apply_minmax(rows, bounds), scaling.apply_minmax(score, bounds)
    train_rows = materialize(assemble(rows, names, schemas.LABEL, keys=["Id", "split"], fill_missing=0.0), "run-rows")
    score_rows = assemble(score, names, None, keys=["Id", "split"], fill_missing=0.0)
    model, unapplied = configs.fit_for(config, train_rows)
    spark.createDataFrame([(config.name, n) for n in unapplied], "config_name string, param string").write.parquet(
        f"{folder}/unsupported"
    )
    mae_by_split(model.transform(trainers._vectors(train_rows))).write.parquet(f"{folder}/mae")
    if config.importance:
        trainers.feature_importance(spark, model, names).write.parquet(f"{folder}/importance")
    if config.coefficient:
        constant = [lo is None or lo == hi for lo, hi in (bounds[c] for c in names)]
        coefs = trainers.linear_coefficients(train_rows.where(F.col("split") == "train"), names, constant)
        trainers.top_bottom(spark, coefs).write.parquet(f"{folder}/coefficients")
    predictions = trainers.predict(model, score_rows).select("Id", F.col("prediction").alias(schemas.LABEL))
    template = read_table(spark, data_dir, "submission_template")
    out = attach_predictions(template, predictions)
    files.write_csv(out, f"{folder}/predictions", single_file=True)
    return files.read_csv(spark, f"{folder}/predictions", schemas.SUBMISSION_TEMPLATE)


def config_comparison(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Fit every run configuration on one split of the matches and rank them by their validation error.

    Errors are taken over the rows of possible matches, which all runs have in
    common. Parameters that no trainer applies are written to a report.
    """
    sides = _split(common.curated(spark, data_dir).select("Id", "matchId"), seed).select("matchId", "split").distinct()
    compared = materialize(common.kept(spark, data_dir).select("Id"), "compared-rows")
    listed = read_table(spark, data_dir, "run_configs")
    runs = [configs.read_config(listed, r[0]) for r in listed.select("config_name").orderBy("config_name").collect()]
    tables = {}
    for text, scaled in {(c.text, c.scaling) for c in runs}:
        names, table, _ = _run_tables(spark, data_dir, text)
        table = materialize(table.select("Id", "matchId", *names, schemas.LABEL).join(sides, "matchId"), "compared-features")
        if scaled:
            table = scaling.apply_minmax(table, scaling.fit_minmax(table.where(F.col("split") == "train"), names))
        tables[text, scaled] = materialize(assemble(table, names, schemas.LABEL, keys=["Id", "split"], fill_missing=0.0), "run-rows")

    def run(config: configs.RunConfig) -> tuple[tuple, list[str]]:
        table = tables[config.text, config.scaling]
        model, left_out = configs.fit_for(config, table)
        scored = model.transform(trainers._vectors(table.join(compared, "Id", "left_semi")))
        errors = {r["split"]: r["mae"] for r in mae_by_split(scored).collect()}
        return (config.name, *trainers.tree_shapes(spark, model), errors["train"], errors["valid"]), left_out

    with ThreadPoolExecutor(len(runs)) as side_by_side:
        found = list(side_by_side.map(run, runs))
    rows, unapplied = [row for row, _ in found], [(row[0], param) for row, left_out in found for param in left_out]
    spark.createDataFrame(unapplied, "config_name string, param string").write.parquet(new_folder(spark, "unsupported"))
    order = {r[0]: i + 1 for i, r in enumerate(sorted(rows, key=lambda r: (r[-1], r[0])))}
    schema = "config_name string, trees int, depth int, leaves int, splits int, train_mae double, valid_mae double, place int"
    return spark.createDataFrame([(*r, order[r[0]]) for r in rows], schema)


def updated_model(first: DataFrame, both: DataFrame, more_trees: int = 200, seed: int = SEED) -> DataFrame:
    """Fit a boosted model on a first load of raw results, and bring it up to date on that and a later load together.

    A match stays on its side of the 90/10 split, whatever else arrives. The saved
    model is loaded again before it gets ``more_trees``; its own trees stay as they are.
    """
    def assembled_rows(raw: DataFrame) -> DataFrame:
        rows = assemble(cleaning.complete_rows(latest_per_key(raw.where(is_good(raw)))), FEATURES, schemas.LABEL)
        valid = sampling.seeded_uniform("matchId", seed) < VALID_SHARE
        return rows.select("features", "label", F.when(valid, "valid").otherwise("train").alias("split"))

    load, preset = materialize(assembled_rows(first), "first-load"), trainers.BOOSTED_PRESET
    trainers.fit_boosted(load)
    saved = trainers.fit_boosted(load)
    updated = trainers.fit_boosted(materialize(assembled_rows(both), "both-loads"), replace(preset, n_trees=preset.n_trees + more_trees), start=saved)
    before, after = (updated.errors[n - 1][1] for n in (preset.n_trees, preset.n_trees + more_trees))
    rows = [("first", len(saved.trees), before, before), ("updated", len(updated.trees), after, before)]
    return first.sparkSession.createDataFrame(rows, "model string, trees int, valid_mae double, saved_mae double")
