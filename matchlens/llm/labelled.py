"""A bounded, repeatable sample of labelled documents for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most labelled documents a model is fitted on.
MAX_FIT_ROWS = 20_000


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int = MAX_FIT_ROWS) -> DataFrame:
    """``(doc_id, text, label)`` of at most ``max_rows`` labelled documents, chosen by a hash of the id.

    Rows with a NULL id or label are left out, and labels of other documents; an id
    labelled twice keeps its larger label.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    )
    # At most max_rows pairs of numbers, so the text never has to be shuffled.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
