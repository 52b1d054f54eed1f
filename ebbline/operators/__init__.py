"""Reusable DataFrame transformations, independent of paths and stored tables.

Timestamps and durations, such as `end`, `cutoff` and `horizon`, are in microseconds unless the name specifies a unit.
"""
