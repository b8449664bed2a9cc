"""Removing lines that an earlier document has too, such as menus, licences and footers.

Lines are compared by 128-bit hashes of their normalised form. An aggregate says in how many
documents each hash occurs and which of these is the first. Only the positions of the
lines to drop return to the documents, never text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenledger.llm.repeats import keyed, original_id
from kitchenledger.llm.text import read_documents
from kitchenledger.operators.sizing import broadcast_if_small, fits
from kitchenledger.operators.skew import join_unevenly
from kitchenledger.session import checkpoint_root

#: A line is dropped when it has at least so many characters and is found in at least so many documents.
MIN_CHARS = 10
MIN_DOCUMENTS = 2

#: White space that does not count at either end of a line.
BLANKS = " \t\n\v\f\r"

#: Dropped positions that may be sent to every task (64 MB).
BROADCAST_MAX_POSITIONS = 1 << 24

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LINE = ["_a", "_b"]


def normalised_line(line: Column) -> Column:
    """The line without outer white space and with A-Z in lower case; other letters keep their case."""
    bare = F.btrim(line, F.lit(BLANKS))
    return F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare)).otherwise(F.translate(bare, _UPPER, _LOWER))


def _hashed_lines(rows: DataFrame, min_chars: int) -> DataFrame:
    """One row per line that is long enough: its document, position and hash."""
    lines = rows.select("doc_id", "tie", F.posexplode(F.split("text", "\n")).alias("position", "line"))
    key = lines.select("doc_id", "tie", "position", normalised_line(F.col("line")).alias("key")).where(F.char_length("key") >= min_chars)
    return key.select("doc_id", "tie", "position", F.xxhash64("key").alias("_a"), F.xxhash64(F.lit(1), "key").alias("_b"))


def _shared_lines(lines: DataFrame, min_documents: int) -> DataFrame:
    """Lines found in enough documents, with the smallest of these and how often they occur."""
    per_document = lines.groupBy(*_LINE, "doc_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_document.groupBy(*_LINE)
        .agg(F.count(F.lit(1)).alias("documents"), F.min("doc_id").alias("first"), F.sum("n").alias("uses"))
        .where(F.col("documents") >= min_documents).select(*_LINE, "first", "uses").checkpoint()
    )


def _owned(lines: DataFrame, shared: DataFrame) -> DataFrame:
    """The lines that are shared, with the first document that has them."""
    if fits(shared):
        return lines.join(F.broadcast(shared), _LINE)
    return join_unevenly(lines, shared, _LINE, "uses", shared.agg(F.sum("uses")).first()[0])


def remove_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Per document ``n_lines``, ``n_dropped`` and the ``kept_text``, its other lines joined by line feeds.

    A line goes if at least ``min_documents`` documents have it and this is not the one with
    the smallest id; a document that repeats a line within itself counts once and keeps or
    loses all of them. Lines are equal if they differ only in outer white space and the case of A-Z; those
    of fewer than ``min_chars`` characters always stay. A NULL text is one empty line. A NULL
    id counts as larger than any other. Rows that share an id are one document.
    """
    checkpoint_root(docs.sparkSession)
    rows = keyed(docs, id_col, text_col)
    lines = _hashed_lines(rows, min_chars)
    repeated = _owned(lines, _shared_lines(lines, min_documents)).where("doc_id > first")
    # Rows with the same id and text have the same positions.
    dropped = repeated.groupBy("doc_id", "tie").agg(F.collect_set("position").alias("dropped")).checkpoint()
    positions = dropped.agg(F.sum(F.size("dropped"))).first()[0] or 0
    dropped = broadcast_if_small(dropped) if positions <= BROADCAST_MAX_POSITIONS else dropped

    def without(split: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(split) - 1), "dropped")
        return F.array_join(F.transform(left, lambda i: F.get(split, i)), "\n")

    split = F.split("text", "\n")
    # The one-element array binds the lines to a name, so that they are split once.
    kept = F.get(F.transform(F.array(split), without), F.lit(0))
    return rows.join(dropped, ["doc_id", "tie"], "left").select(
        original_id(), F.size(split).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(kept).alias("kept_text"),
    )


def repeated_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """What every document loses as repeated lines, with a digest of what stays."""
    cut = remove_repeated_lines(read_documents(spark, root))
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
