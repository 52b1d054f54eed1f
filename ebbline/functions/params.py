"""Lookups in the key/value parameter arrays of a raw event.

These avoid higher-order functions, which Spark interprets row by row, and maps, which reject duplicate keys.
`keys` is the array of entry keys. Project it as a separate column so it is computed once per row for all lookups.
"""

from pyspark.sql import Column
from pyspark.sql.functions import array_position, array_remove, array_size, get


def get_param_value(entries: Column, keys: Column, key: str) -> Column:
    """Return the struct of typed value fields for the first entry matching `key`, or null if there is none."""
    return get(entries, (array_position(keys, key) - 1).cast("int"))["value"]


def count_key_occurrences(keys: Column, key: str) -> Column:
    """Count the entries matching `key`. Returns null for a null array."""
    return array_size(keys) - array_size(array_remove(keys, key))
