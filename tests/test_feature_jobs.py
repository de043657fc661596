"""Feature jobs against their DuckDB statements."""

from __future__ import annotations

import pytest

from matchlens.jobs import feature_jobs as fj
from tests.conftest import data_dir
from tests.oracle import assert_same_rows

CASES = {
    "total_features": (fj.total_features, fj.TOTAL_FEATURES_SQL),
    "ratio_features": (fj.ratio_features, fj.RATIO_FEATURES_SQL),
    "fill_non_finite": (fj.fill_non_finite, fj.FILL_NON_FINITE_SQL),
    "team_best_features": (fj.team_best_features, fj.TEAM_BEST_FEATURES_SQL),
    "rebuild_kill_place": (fj.rebuild_kill_place, fj.REBUILD_KILL_PLACE_SQL),
    "map_size_flag": (fj.map_size_flag, fj.MAP_SIZE_FLAG_SQL),
    "crawling_flag": (fj.crawling_flag, fj.CRAWLING_FLAG_SQL),
    "skill_tiers": (fj.skill_tiers, fj.SKILL_TIERS_SQL),
    "skill_tier_cutoffs": (fj.skill_tier_cutoffs, fj.SKILL_TIER_CUTOFFS_SQL),
    "group_context": (fj.group_context, fj.GROUP_CONTEXT_SQL),
    "ratio_to_match_mean": (fj.ratio_to_match_mean, fj.RATIO_TO_MATCH_MEAN_SQL),
    "share_of_match_total": (fj.share_of_match_total, fj.SHARE_OF_MATCH_TOTAL_SQL),
    "cleaned_team_kill_rank": (fj.cleaned_team_kill_rank, fj.CLEANED_TEAM_KILL_RANK_SQL),
    "group_feature_family": (fj.group_feature_family, fj.GROUP_FEATURE_FAMILY_SQL),
    "size_adjusted_features": (fj.size_adjusted_features, fj.SIZE_ADJUSTED_FEATURES_SQL),
    "relative_team_features": (fj.relative_team_features, fj.RELATIVE_TEAM_FEATURES_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, folder):
    job, sql = CASES[name]
    path = data_dir(folder)
    assert_same_rows(job(spark, path), path, sql)
