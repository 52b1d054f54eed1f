"""Catalog helpers that expose stored tables as SQL views."""

from pyspark.sql import DataFrame, SparkSession


def create_view(spark: SparkSession, name: str, query: str) -> DataFrame:
    """Create or replace a view, and return it as a DataFrame.

    A qualified name such as `database.view` is persisted in the catalog for dashboards; an unqualified name creates
    a temporary view. The view is defined in SQL so that every read lists the current files, whereas a view created
    from a DataFrame would keep its original file listing.
    """
    quoted_name = ".".join(map(quoted, name.split(".")))
    spark.sql(
        f"CREATE OR REPLACE {'VIEW' if '.' in name else 'TEMPORARY VIEW'} {quoted_name} AS {query}"
    )
    return spark.table(quoted_name)


def quoted(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
