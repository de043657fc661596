"""Read tables by their declared schema.

No type inference: a stored column that is missing or has another type is an
error, never a silent cast. Reading the schema touches only Parquet footers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from matchlens import schemas


class SchemaMismatch(ValueError):
    """A stored table does not match its declared schema."""


def check_schema(df: DataFrame, declared: T.StructType, name: str = "table") -> DataFrame:
    """Project ``df`` to ``declared`` after checking every declared column.

    Names must match exactly; types must be equal. Extra stored columns are
    ignored.
    """
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in declared.fields:
        if f.name not in stored:
            problems.append(f"{f.name}: missing")
        elif stored[f.name] != f.dataType:
            problems.append(
                f"{f.name}: stored {stored[f.name].simpleString()}, "
                f"declared {f.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name} does not match its declared schema: " + "; ".join(problems))
    return df.select(*[f.name for f in declared.fields])


def read_declared(spark: SparkSession, path: str, declared: T.StructType, name: str = "table") -> DataFrame:
    """Read a Parquet table and check it against ``declared``."""
    return check_schema(spark.read.parquet(path), declared, name)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known tables (see ``schemas.TABLE_SCHEMAS``) from a folder."""
    return read_declared(spark, table_path(data_dir, name), schemas.TABLE_SCHEMAS[name], name)


def load_datasets(spark: SparkSession, data_dir: str) -> tuple[tuple[DataFrame, str], tuple[DataFrame, DataFrame]]:
    """The labelled table with its target name, and the scoring table with its output template."""
    train = read_table(spark, data_dir, "match_players")
    test = read_table(spark, data_dir, "scoring_players")
    template = read_table(spark, data_dir, "submission_template")
    return (train, schemas.LABEL), (test, template)
