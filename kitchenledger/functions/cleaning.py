"""Parsing rules for the raw text the tills and the courier app send.

Missing values arrive three ways: NULL, the empty string and the text 'null'.
Measurements carry free-form unit suffixes ('13.4km', '25mins', '7 km'); the
first run of lower-case letters is the unit and is dropped, and what remains
must be a plain decimal number. Change lists are comma-separated topping ids.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Spellings of a missing value besides NULL; matched exactly and case-sensitively.
MISSING_TEXT = ("", "null")

#: A plain decimal number once the unit is gone: digits with an optional fraction.
PLAIN_NUMBER = r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"

#: The only accepted pickup layout, read without a time zone.
PICKUP_LAYOUT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_to_null(c: Column | str) -> Column:
    """NULL for NULL, '' and 'null'; any other text unchanged, untrimmed."""
    c = _col(c)
    return F.when(~c.isin(*MISSING_TEXT), c)


def strip_unit(c: Column | str) -> Column:
    """Drop the first run of lower-case letters a-z, then trim spaces."""
    return F.trim(F.regexp_replace(_col(c), r"^([^a-z]*)[a-z]+", "$1"))


def parse_measure(c: Column | str) -> Column:
    """Distance or duration text as a double; NULL if missing or not a plain number."""
    text = strip_unit(missing_to_null(c))
    return F.when(text.rlike(PLAIN_NUMBER), text.cast("double"))


def parse_pickup(c: Column | str) -> Column:
    """Pickup text 'yyyy-MM-dd HH:mm:ss' as a timestamp without time zone."""
    text = missing_to_null(c)
    return F.when(text.rlike(PICKUP_LAYOUT), text.try_cast("timestamp_ntz"))


def unparseable(raw: Column | str, parsed: Column) -> Column:
    """True when a value is present (not a missing spelling) but did not parse."""
    return missing_to_null(raw).isNotNull() & parsed.isNull()


def id_list(c: Column | str) -> Column:
    """Comma-separated ids as ``array<bigint>``; spaces around tokens are ignored.

    A NULL or missing list is the empty array, repeated ids stay repeated, and a
    token that is not an integer is skipped.
    """
    tokens = F.split(missing_to_null(c), ",")
    ids = F.filter(F.transform(tokens, lambda t: F.trim(t).try_cast("bigint")), lambda x: x.isNotNull())
    return F.coalesce(ids, F.array().cast("array<bigint>"))


def cancelled_flag(c: Column | str) -> Column:
    """A cancellation reason that, lower-cased, mentions 'cancel' ('Reassigned' does not)."""
    return F.coalesce(F.lower(_col(c)).contains("cancel"), F.lit(False))


def normalised_reason(c: Column | str) -> Column:
    """Cancellation text with white space runs made one space, trimmed, lower-cased."""
    return F.lower(F.trim(F.regexp_replace(_col(c), r"\s+", " ")))
