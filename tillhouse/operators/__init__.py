"""Reusable DataFrame operators for the jobs, designed for skewed data where one key may account for most rows."""
