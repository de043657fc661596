"""Profiling jobs against their DuckDB statements, and approximate summaries by their rank bounds."""

from __future__ import annotations

import bisect
import math
from datetime import datetime, timezone

import pytest

from matchlens.jobs import common
from matchlens.jobs import feature_jobs as fj
from matchlens.jobs import profile_jobs as pj
from matchlens.schemas import MATCH_PLAYERS
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duck

CASES = {
    "match_type_counts": (pj.match_type_counts, pj.MATCH_TYPE_COUNTS_SQL),
    "rating_value_counts": (pj.rating_value_counts, pj.RATING_VALUE_COUNTS_SQL),
    "oversized_teams": (pj.oversized_teams, pj.OVERSIZED_TEAMS_SQL),
    "match_max_kills": (pj.match_max_kills, pj.MATCH_MAX_KILLS_SQL),
    "null_counts": (pj.null_counts, pj.NULL_COUNTS_SQL),
    "table_profile": (pj.table_profile, pj.TABLE_PROFILE_SQL),
    "describe_ratings": (pj.describe_ratings, pj.DESCRIBE_RATINGS_SQL),
    "column_extents": (pj.column_extents, pj.COLUMN_EXTENTS_SQL),
    "corr_matrix": (pj.corr_matrix, pj.CORR_MATRIX_SQL),
    "corr_with_target": (pj.corr_with_target, pj.CORR_WITH_TARGET_SQL),
    "league_correlation": (pj.league_correlation, pj.LEAGUE_CORRELATION_SQL),
    "league_moments": (pj.league_moments, pj.LEAGUE_MOMENTS_SQL),
    "sentinel_audit": (pj.sentinel_audit, pj.SENTINEL_AUDIT_SQL),
    "match_size_distribution": (pj.match_size_distribution, pj.MATCH_SIZE_DISTRIBUTION_SQL),
    "max_kills_distribution": (pj.max_kills_distribution, pj.MAX_KILLS_DISTRIBUTION_SQL),
    "rating_scatter_density": (pj.rating_scatter_density, pj.RATING_SCATTER_DENSITY_SQL),
    "head_rows": (pj.head_rows, pj.HEAD_ROWS_SQL),
    "league_columns_by_position": (pj.league_columns_by_position, pj.LEAGUE_COLUMNS_BY_POSITION_SQL),
    "downcast_numeric": (pj.downcast_numeric, pj.DOWNCAST_NUMERIC_SQL),
    "drop_columns": (pj.drop_columns, pj.DROP_COLUMNS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, folder):
    job, sql = CASES[name]
    path = data_dir(folder)
    digits = 7 if name in ("corr_matrix", "corr_with_target") else 9
    assert_same_rows(job(spark, path), path, sql, digits)


def _within_rank(sorted_values, v, q, tol):
    """True when the rank interval of ``v`` (share below, share at or below) comes within ``tol`` of ``q``.

    With tied values no single share may be near ``q``, so ties count as one
    interval of ranks.
    """
    n = len(sorted_values)
    below = bisect.bisect_left(sorted_values, v) / n
    at_or_below = bisect.bisect_right(sorted_values, v) / n
    return below - tol <= q <= at_or_below + tol


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_approx_describe_quartiles_within_rank_bound(spark, folder):
    path = data_dir(folder)
    got = {r["column"]: r for r in pj.approx_describe_columns(spark, path).collect()}
    con = duck(path)
    for column, r in got.items():
        values = sorted(
            v for (v,) in con.execute(f"SELECT {column} FROM ({common.CURATED_ROWS_SQL}) c").fetchall()
            if v is not None and not (isinstance(v, float) and math.isnan(v))
        )
        assert r["count"] == len(values)
        if not values:
            assert r["q50"] is None
            continue
        assert r["min"] == values[0] and r["max"] == values[-1]
        assert math.isclose(r["mean"], sum(values) / len(values), rel_tol=1e-9, abs_tol=1e-12)
        for q, key in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            assert r[key] in set(values)
            assert _within_rank(values, r[key], q, 0.01), (column, key, r[key])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_approx_cutoffs_follow_from_their_quantiles(spark, folder):
    path = data_dir(folder)
    r = fj.approx_skill_tier_cutoffs(spark, path).collect()[0]
    con = duck(path)
    labels = sorted(
        v for (v,) in con.execute(f"SELECT winPlacePerc FROM ({common.KEPT_ROWS_SQL}) k").fetchall() if v is not None
    )
    for q, key in ((0.9, "p90"), (0.1, "p10")):
        assert r[key] in set(labels)
        assert _within_rank(labels, r[key], q, 0.001), (key, r[key])
    above = [v for v in labels if v > r["p90"]]
    below = [v for v in labels if v < r["p10"]]
    assert r["upper_cut"] == (min(above) if above else None)
    assert r["lower_cut"] == (max(below) if below else None)


def test_eda_report_has_every_section(spark, tmp_path):
    path = data_dir("odd")
    sections = {r["section"] for r in pj.eda_report(spark, path, str(tmp_path)).select("section").distinct().collect()}
    assert spark.read.parquet(str(tmp_path / "match_type_counts")).collect() == pj.match_type_counts(spark, path).collect()
    assert {"table_profile", "null_counts", "match_type_counts", "corr_with_target", "sentinel_audit"} <= sections


def test_eda_report_curates_the_rows_once(spark, monkeypatch, tmp_path):
    day = [datetime(2026, 1, d, tzinfo=timezone.utc) for d in (1, 2)]
    versions = [("a", "t1", "m1", 1, day[0]), ("a", "t1", "m1", 5, day[1]), ("b", "t1", "m1", 2, day[0]), ("c", "t2", "m2", None, day[0])]
    rows = [dict.fromkeys(MATCH_PLAYERS.fieldNames()) | dict(zip(("Id", "groupId", "matchId", "kills", "ingested_at"), v)) for v in versions]
    spark.createDataFrame(rows, MATCH_PLAYERS).write.parquet(f"{tmp_path}/match_players.parquet")
    curate, calls = common.curated, []
    monkeypatch.setattr(common, "curated", lambda *a: calls.append(a) or curate(*a))
    sections = pj.eda_sections(spark, str(tmp_path))
    assert {tuple(r) for r in sections["match_size_distribution"][0].collect()} == {(2, 1, 2), (1, 1, 1)}
    assert [tuple(r) for r in sections["max_kills_distribution"][0].collect()] == [(5, 1, 2)]
    assert len(calls) == 1


def test_rows_that_break_rating_rules_are_listed_once_per_rule(spark):
    rows = [("a", 0, 0, -1), ("b", 10, 0, 5), ("c", 10, 10, -1), ("d", None, 3, 7)]
    df = spark.createDataFrame(rows, "Id string, killPoints int, winPoints int, rankPoints int")
    got = {(r["Id"], r["rule"]) for r in pj.sentinel_violations(df).collect()}
    assert got == {("a", "kill_zero_rank_none"), ("a", "win_zero_rank_none"), ("b", "kill_set_rank_set"), ("d", "win_set_rank_set")}
