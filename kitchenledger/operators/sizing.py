"""Size checks in front of broadcast joins.

A side is broadcast only after counting it against a row bound. The count is a plain
aggregate, so every partition sends one number, and a Parquet table is counted from its
footers. The count is remembered with the DataFrame that was counted, never by file path,
so a table that is rewritten in place is counted anew when it is read again. A projection
or filter of a checked table can pass that table as ``bound_by``, since it has no more
rows. Past the bound the join is left to Spark's shuffle strategies, with adaptive
execution splitting skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a side that may be copied to every task (about 50 MB for narrow rows).
BROADCAST_MAX_ROWS = 1_000_000

#: Session setting that overrides :data:`BROADCAST_MAX_ROWS`.
BROADCAST_MAX_ROWS_CONF = "kitchenledger.broadcast.maxRows"

#: Entries of a dictionary value shipped inside every row. Map and array lookups
#: scan their entries, so this bound is far below the broadcast bound.
DICTIONARY_MAX_ROWS = 10_000
DICTIONARY_MAX_ROWS_CONF = "kitchenledger.dictionary.maxRows"

_COUNTED = "_kitchenledger_row_count"


def broadcast_limit(df: DataFrame) -> int:
    value = df.sparkSession.conf.get(BROADCAST_MAX_ROWS_CONF, None)
    return int(value) if value else BROADCAST_MAX_ROWS


def dictionary_limit(df: DataFrame) -> int:
    """Bound for dictionaries: the dictionary setting, never above the broadcast bound."""
    value = df.sparkSession.conf.get(DICTIONARY_MAX_ROWS_CONF, None)
    return min(int(value) if value else DICTIONARY_MAX_ROWS, broadcast_limit(df))


def fits(df: DataFrame, max_rows: int | None = None) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (counted at most once)."""
    bound = broadcast_limit(df) if max_rows is None else max_rows
    if _COUNTED not in df.__dict__:
        df.__dict__[_COUNTED] = df.count()
    return df.__dict__[_COUNTED] <= bound


def broadcast_if_small(df: DataFrame, max_rows: int | None = None, bound_by: DataFrame | None = None) -> DataFrame:
    """``df`` marked for broadcast when it (or ``bound_by``, a table it was
    projected or filtered from) passes the size check, else unchanged."""
    return F.broadcast(df) if fits(bound_by if bound_by is not None else df, max_rows) else df
