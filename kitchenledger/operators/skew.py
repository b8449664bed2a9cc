"""Looking up keys of which a few hold a large part of all rows.

In a shuffled join all rows of a key meet in one task. Only few keys can be that
frequent, though: at most ``n`` keys each have more than one in ``n`` of all rows. These are
always small enough to be sent to every task, and the join of the others is even.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys that have more than one row in this number are looked up without a shuffle.
FREQUENT = 10_000


def join_unevenly(rows: DataFrame, lookup: DataFrame, on: str | list[str], uses: str, total: int, how: str = "inner") -> DataFrame:
    """``rows`` joined with ``lookup``, which has one row per key; ``how`` is ``inner`` or ``left``.

    ``uses`` is the column of ``lookup`` that says how many of the ``total`` rows have the key.
    """
    frequent = F.col(uses) > total // FREQUENT
    lookup, others = (lookup.where(part).drop(uses) for part in (frequent, ~frequent))
    rest = rows if how == "inner" else rows.join(F.broadcast(lookup), on, "left_anti")
    return rows.join(F.broadcast(lookup), on).unionByName(rest.join(others, on, how))
