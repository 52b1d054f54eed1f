"""Login and deposit predicates and amount aggregates for flattened events."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, zeroifnull

from ebbline.names import ACTION, AMOUNT, DEPOSIT


def is_login() -> Column:
    return col("event_name") == "login"


def is_deposit() -> Column:
    return col(ACTION) == DEPOSIT


def sum_amount_where(condition: Column) -> Column:
    """Sum the amounts of events matching `condition`, returning 0 if none match."""
    return zeroifnull(F.sum(when(condition, col(AMOUNT))))
