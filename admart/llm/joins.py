"""Aggregates joined back to the rows that they come from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_group_values(rows: DataFrame, key: str, having: str | None = None, **values: Column) -> DataFrame:
    """``rows`` with aggregates over all rows of the same ``key``, of the groups that meet ``having``.

    A window would gather a frequent key's rows in one task.  So would a plain
    join with the aggregates: as they are placed by the key already, they get
    no shuffle of their own, and Spark only splits a join between two shuffles.
    Their key is therefore an aggregate as well.  Rows with a NULL key go.
    """
    groups = rows.groupBy(key).agg(F.min(key).alias("_key"), *(value.alias(name) for name, value in values.items())).drop(key)
    if having:
        groups = groups.where(having)
    return rows.join(groups, F.col(key) == F.col("_key")).drop("_key")
