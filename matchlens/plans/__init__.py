"""Domain plans for match results: cleaning, features, pipelines and reports.

The generic operators know no column names; these modules apply them with the
columns and thresholds of battle-royale match results.
"""
