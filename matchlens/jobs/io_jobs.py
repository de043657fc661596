"""Loading, curation, merging, file round trips and prediction output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens import schemas
from matchlens.sources import curation, files
from matchlens.sources.tables import load_datasets as load_three, read_table
from matchlens.workspace import new_folder


def ingest_player_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw player results, quarantine bad rows and write the curated table.

    Returns the curated table as read back from its folder.
    """
    curated, _, _ = curation.ingest(spark, read_table(spark, data_dir, "match_players"))
    return curated


def load_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of the three modelling tables, read by their declared schemas."""
    (train, target), (test, template) = load_three(spark, data_dir)
    parts = [
        train.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit("match_players").alias("table_name"), "rows",
            F.lit(len(train.columns)).alias("columns"), F.lit(target).alias("target"),
        ),
        test.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit("scoring_players").alias("table_name"), "rows",
            F.lit(len(test.columns)).alias("columns"), F.lit(None).cast("string").alias("target"),
        ),
        template.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit("submission_template").alias("table_name"), "rows",
            F.lit(len(template.columns)).alias("columns"), F.lit(None).cast("string").alias("target"),
        ),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


LOAD_DATASETS_SQL = """
SELECT 'match_players' AS table_name, count(*) AS rows, 30 AS columns, 'winPlacePerc' AS target FROM match_players
UNION ALL SELECT 'scoring_players', count(*), 29, NULL FROM scoring_players
UNION ALL SELECT 'submission_template', count(*), 2, NULL FROM submission_template
"""


def attach_predictions(template: DataFrame, predictions: DataFrame, key: str = "Id",
                       target: str = schemas.LABEL) -> DataFrame:
    """The template with its ``target`` replaced by the prediction for each key.

    Predictions are reduced to one per key before the join, so template keys
    are never repeated; keys without a prediction get NULL and predictions
    for keys absent from the template are dropped. The reduction's output is
    already partitioned by key, so the join adds no further shuffle of it.
    """
    one = predictions.groupBy(key).agg(F.max(target).alias(target))
    return template.drop(target).join(one, on=key, how="left").select(key, target)


def csv_sink_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the output template as headed CSV in one file and read the folder back."""
    template = read_table(spark, data_dir, "submission_template")
    path = new_folder(spark, "predictions-csv")
    files.write_csv(template, path, single_file=True)
    return files.read_csv(spark, path, schemas.SUBMISSION_TEMPLATE)


CSV_SINK_PREDICTIONS_SQL = "SELECT Id, winPlacePerc FROM submission_template"


def snapshot_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the raw player table with its types to a new folder and reload it."""
    raw = read_table(spark, data_dir, "match_players")
    path = new_folder(spark, "snapshot")
    files.write_snapshot(raw, path)
    return files.read_snapshot(spark, path, schemas.MATCH_PLAYERS)


SNAPSHOT_ROUNDTRIP_SQL = "SELECT * FROM match_players"
