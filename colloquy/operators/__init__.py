"""Operators: lookups, joins, counts, checks and graph jobs over the forum tables."""
