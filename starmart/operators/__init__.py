"""Reusable DataFrame operators: survivor selection, rankings, period change, statistics."""
