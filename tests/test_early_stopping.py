"""Where boosting with patience stops, and the exploration table as a whole."""

from __future__ import annotations

from matchlens.jobs import model_jobs


def test_exploration_table_has_rows(spark, small_dir):
    df = model_jobs.exploration_features(spark, small_dir)
    rows = df.collect()
    assert rows and len(rows[0]) == len(df.columns)
