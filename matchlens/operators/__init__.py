"""Generic DataFrame operators: rows, groups, ranks, profiles, statistics, sampling."""
