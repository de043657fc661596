"""Cleaning jobs against their DuckDB statements, on a small scale and on odd rows."""

from __future__ import annotations

import pytest

from matchlens.jobs import cleaning_jobs as cj
from tests.conftest import data_dir
from tests.oracle import assert_same_rows

CASES = {
    "drop_incomplete_rows": (cj.drop_incomplete_rows, cj.DROP_INCOMPLETE_ROWS_SQL),
    "standard_mode_filter": (cj.standard_mode_filter, cj.STANDARD_MODE_FILTER_SQL),
    "missing_label_rows": (cj.missing_label_rows, cj.MISSING_LABEL_ROWS_SQL),
    "remove_outliers": (cj.remove_outliers, cj.REMOVE_OUTLIERS_SQL),
    "outlier_rule_counts": (cj.outlier_rule_counts, cj.OUTLIER_RULE_COUNTS_SQL),
    "match_type_flags": (cj.match_type_flags, cj.MATCH_TYPE_FLAGS_SQL),
    "drop_impossible_matches": (cj.drop_impossible_matches, cj.DROP_IMPOSSIBLE_MATCHES_SQL),
    "team_count_gap": (cj.team_count_gap, cj.TEAM_COUNT_GAP_SQL),
    "repair_team_counts": (cj.repair_team_counts, cj.REPAIR_TEAM_COUNTS_SQL),
    "repair_place_gap": (cj.repair_place_gap, cj.REPAIR_PLACE_GAP_SQL),
    "repair_audit": (cj.repair_audit, cj.REPAIR_AUDIT_SQL),
    "gap_counts_by_value": (cj.gap_counts_by_value, cj.GAP_COUNTS_BY_VALUE_SQL),
    "place_gap_tail": (cj.place_gap_tail, cj.PLACE_GAP_TAIL_SQL),
    "non_team_gap_share": (cj.non_team_gap_share, cj.NON_TEAM_GAP_SHARE_SQL),
    "cleaning_funnel": (cj.cleaning_funnel, cj.CLEANING_FUNNEL_SQL),
    "match_quality_report": (cj.match_quality_report, cj.MATCH_QUALITY_REPORT_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, folder):
    job, sql = CASES[name]
    path = data_dir(folder)
    assert_same_rows(job(spark, path), path, sql)
