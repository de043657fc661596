"""CSV and snapshot readers and writers.

CSV is written so that it reads back exactly: NULL as an empty field, NaN as
``NaN``, timestamps as ISO-8601 with microseconds and offset, text neither
trimmed nor padded, and doubles in their shortest round-trip form.

Because NULL is an empty field, an empty string reads back as NULL; keys and
text that must keep an empty string need a typed snapshot instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Timestamps with microseconds and a zone offset.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "nullValue": "",
    "nanValue": "NaN",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
    "timestampFormat": TIMESTAMP_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write headed, comma-separated text to a new folder, with no index column.

    ``single_file`` gathers the finished rows in one task that writes exactly one
    data file, so it is only for outputs a person or a submission system wants as
    one file. The work before it stays spread over all tasks.
    """
    out = df.repartition(1) if single_file else df
    (
        out.write.mode("errorifexists")
        .options(**_CSV_OPTIONS)
        .option("emptyValue", '""')
        .option("quoteAll", "false")
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read headed CSV with a declared schema, or infer the types when none is given.

    With a schema, a field that does not parse is an error rather than a NULL.
    """
    reader = spark.read.options(**_CSV_OPTIONS)
    if schema is not None:
        return reader.option("mode", "FAILFAST").option("enforceSchema", "false").schema(schema).csv(path)
    return reader.option("inferSchema", "true").csv(path)


def write_snapshot(df: DataFrame, path: str) -> None:
    """Save a table with its types to a new folder (Parquet)."""
    df.write.mode("errorifexists").parquet(path)


def read_snapshot(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Reload a saved table; with ``schema`` the stored types are checked against it."""
    df = spark.read.parquet(path)
    if schema is not None:
        from matchlens.sources.tables import check_schema

        return check_schema(df, schema, path)
    return df
