"""Turning id arrays into names.

When the dimension passes the dictionary size check it becomes one map value
computed by an uncorrelated scalar subquery: Spark evaluates it once and ships it
to every task, so each row is translated in place with no shuffle of the facts. A
dimension past the bound is joined instead (see the callers' fallbacks).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitchenledger.operators.sizing import dictionary_limit, fits


def dictionary(dim: DataFrame, key: str, value: str) -> Column:
    """A ``map<key, value>`` literal built from a small dimension table."""
    entries = dim.where(F.col(key).isNotNull()).select(F.struct(key, value).alias("e"))
    return entries.agg(F.map_from_entries(F.collect_list("e"))).scalar()


def small_dictionary(dim: DataFrame, key: str, value: str, max_rows: int | None = None) -> Column | None:
    """:func:`dictionary` when ``dim`` passes the dictionary size check, else ``None``.

    Lookups in a map value scan its keys, so the bound is the dictionary bound, far
    below the broadcast bound.
    """
    bound = dictionary_limit(dim) if max_rows is None else max_rows
    return dictionary(dim, key, value) if fits(dim, bound) else None


def with_dictionary(df: DataFrame, name: str, mapping: Column) -> DataFrame:
    """Attach a dictionary as a column; subqueries may not appear inside lambdas."""
    return df.withColumn(name, mapping)


def names_of(ids: Column, names: Column) -> Column:
    """Names of the ids in list order, repeats kept, unknown ids skipped."""
    return F.filter(F.transform(ids, lambda i: F.element_at(names, i)), lambda n: n.isNotNull())
