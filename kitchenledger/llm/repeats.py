"""Parts of documents that repeat earlier documents, found without comparing pairs.

A unit is a byte or a word. A unit is repeated when a string of ``length`` units that
covers it also occurs in a document with a smaller id. The search has three steps.

1. Every string of ``length`` units picks one of its short substrings, its anchor, by
   smallest hash; equal strings pick equal anchors. Neighbouring strings mostly share an
   anchor, and their union is the anchor's context. Documents are reduced to one entry
   per context, about 16 times fewer than units.
2. Entries meet by anchor. Where an equal context exists in a smaller document, all of it
   is repeated. What is left open are first occurrences of a context whose anchor also
   occurs in other contexts, as at the edges of a copied passage.
3. For those alone the units themselves are sent, by anchor, to a ``matcher``, which
   indexes them and says which strings occur in smaller documents.

An anchor may be open in very many contexts, such as one in a line that a third of all documents
share. No task holds such a group. In the second step, a part of the input in which an anchor
occurs in several documents says so once to the anchor's task and deals out its contexts by their own
hashes. Before the third, a group that is too large for an index is divided: a string that lies
around an anchor has half of its other units or more on one side of it, so each context is cut in two,
and both halves get a longer anchor, which fewer contexts share. Halves that an earlier
document has too are repeated as a whole and leave. This goes on until the groups are
small, or the anchors are whole strings and nothing is left to tell apart.

Entries of equal contexts are combined before they are sent, so a passage that very many
documents share arrives once from each part of the input.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitchenledger.llm.text import RangeHash, map_texts, window_hashes, windows_within
from kitchenledger.operators.sizing import broadcast_if_small
from kitchenledger.session import checkpoint_root

#: Units of a text that are looked at together when its anchors are picked.
BLOCK_UNITS = 1 << 19

#: Bytes of text whose entries meet in one group, and open contexts that are indexed together, about.
GROUP_BYTES = 16 << 20
SHARD_ROWS = 4000

#: Open contexts of one anchor that a matcher indexes at most.
MAX_STRETCHES = 1000

#: Packed bytes that may be sent to every task; a long text can have very many spans.
BROADCAST_MAX_BYTES = 128 << 20

_LOW = np.uint64((1 << 32) - 1)
#: ``offset`` is the anchor's place in the context; without ``strings`` an entry only says that a document has the anchor.
_ENTRY = np.dtype([("anchor", "u8"), ("digest", "u8"), ("start", "u4"), ("doc", "u4"), ("strings", "u1"), ("offset", "u1"), ("shared", "?")])
_SPAN = np.dtype([("start", "u4"), ("end", "u4")])
_OPEN = np.dtype([("anchor", "u8"), ("start", "u4"), ("end", "u4"), ("doc", "u4"), ("offset", "u1")])
_KEY = np.dtype([("doc_id", "i8"), ("tie", "i8")])

#: Units of the texts of a column: their values, and where each text's begin.
Units = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
#: From contexts of one shard (anchor, id of the document, units) to a flag for each string in them.
Matcher = Callable[[np.ndarray, np.ndarray, list[np.ndarray], int], list[np.ndarray]]


def _packed_rows(rows: np.ndarray) -> bytes:
    """The rows with their first bytes together, then their second ones, and so on.

    Numbers that are small or alike then leave long runs of equal bytes, which a shuffle compresses away.
    """
    return np.ascontiguousarray(rows).view(np.uint8).reshape(len(rows), rows.dtype.itemsize).T.tobytes()


def _unpacked_rows(packed: bytes, kind: np.dtype) -> np.ndarray:
    return np.frombuffer(packed, dtype=np.uint8).reshape(kind.itemsize, -1).T.copy().view(kind)[:, 0]


def _broadcast_if_light(df: DataFrame, packed: str) -> DataFrame:
    """``df`` marked for broadcast when both its rows and the bytes of ``packed`` are few."""
    size = df.agg(F.sum(F.length(packed))).first()[0] or 0
    return broadcast_if_small(df) if size <= BROADCAST_MAX_BYTES else df


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def contexts(units: np.ndarray, bounds: np.ndarray, length: int, anchor: int, block: int = BLOCK_UNITS) -> np.ndarray:
    """One entry for each anchor of each text; ``strings`` begin one after the other from ``start`` on.

    About ``block`` units are looked at together, whatever the texts' lengths. The next block begins
    with the context that this one may have cut off, so entries don't depend on the blocks.
    """
    begin, total, out = 0, int(bounds[-1]), []
    while True:
        end = min(total, begin + max(block, 4 * length))
        found = _contexts(units[begin:end], np.clip(bounds - begin, 0, end - begin), length, anchor)
        found["start"] += np.uint32(begin)
        after = end - length + 1
        if end < total and len(found) and int(found["start"][-1]) + int(found["strings"][-1]) == after:
            after, found = int(found["start"][-1]), found[:-1]
        found["start"] -= bounds[found["doc"]].astype(np.uint32)
        out.append(found)
        if end == total:
            return np.concatenate(out)
        begin = after


def _contexts(units: np.ndarray, bounds: np.ndarray, length: int, anchor: int) -> np.ndarray:
    """The entries of one block, with ``start`` counted from its beginning."""
    starts = windows_within(bounds, length)
    if not len(starts):
        return np.zeros(0, dtype=_ENTRY)
    hashes = window_hashes(units, anchor)
    ranked = (hashes & ~_LOW) | np.arange(len(hashes), dtype=np.uint64)
    at = (_sliding_min(ranked, length - anchor + 1)[starts] & _LOW).astype(np.int64)
    new = np.ones(len(starts), dtype=bool)
    new[1:] = (at[1:] != at[:-1]) | (starts[1:] != starts[:-1] + 1)
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(starts)))
    out = np.zeros(len(first), dtype=_ENTRY)
    out["start"], out["strings"], out["anchor"] = starts[first], count, hashes[at[first]]
    begin, end = starts[first], starts[first] + count - 1 + length
    out["offset"] = at[first] - begin
    out["digest"] = RangeHash(units, seed=1)(begin, end) + (at[first] - begin).astype(np.uint64)
    out["doc"] = np.searchsorted(bounds, starts[first], side="right") - 1
    return out


def _later(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which rows have the same key as a row with a smaller id."""
    order = np.lexsort((ids, keys))
    new = np.ones(len(keys), dtype=bool)
    new[1:] = keys[order[1:]] != keys[order[:-1]]
    least = ids[order][new][np.cumsum(new) - 1] if len(keys) else ids
    out = np.zeros(len(keys), dtype=bool)
    out[order] = ids[order] > least
    return out


def _in_several(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which rows have a key that occurs with more than one id."""
    order = np.argsort(keys)
    first = np.flatnonzero(np.append(True, keys[order[1:]] != keys[order[:-1]])[: len(order)])
    out = np.zeros(len(keys), dtype=bool)
    if len(first):
        several = np.minimum.reduceat(ids[order], first) < np.maximum.reduceat(ids[order], first)
        out[order] = np.repeat(several, np.diff(np.append(first, len(order))))
    return out


def _witnesses(found: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each anchor an entry of its smallest and one of its greatest document, without strings."""
    order = np.lexsort((ids[found["doc"]], found["anchor"]))
    new = np.append(True, found["anchor"][order[1:]] != found["anchor"][order[:-1]])[: len(order)]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(order))[: len(first)] - 1
    out = found[order[np.concatenate([first, last])]].copy()
    out["strings"] = 0
    return out


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Overlapping and touching spans joined, in order."""
    if not len(spans):
        return spans
    spans = np.sort(spans, order="start")
    reach = np.maximum.accumulate(spans["end"])
    new = np.ones(len(spans), dtype=bool)
    new[1:] = spans["start"][1:] > reach[:-1]
    out = spans[new].copy()
    out["end"] = reach[np.append(np.flatnonzero(new)[1:] - 1, len(spans) - 1)]
    return out


def repeated_spans(docs: DataFrame, units: Units, matcher: Matcher, length: int, anchor: int) -> DataFrame:
    """Per document with repeats its ``doc_id``, ``tie`` and ``spans`` of units (packed start and end).

    ``docs`` has ``doc_id``, ``text`` and ``tie``, which tells apart rows with the same id.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // GROUP_BYTES))

    def summarise(part: pa.RecordBatch) -> dict[str, object]:
        ids = part.column(0).to_numpy()
        keys = np.zeros(len(part), dtype=_KEY)
        keys["doc_id"], keys["tie"] = ids, part.column(2).to_numpy()
        found = contexts(*units(part.column(1)), length, anchor)
        known = _later(found["digest"], ids[found["doc"]])
        found["shared"] = _in_several(found["anchor"], ids[found["doc"]])
        told = _witnesses(found[found["shared"]], ids)
        told["shared"], told["digest"] = False, 0
        # What is settled here can go anywhere; it is dealt out by document.
        found["anchor"][known] = found["digest"][known] = 0
        by = np.where(known, keys["tie"][found["doc"]].view(np.uint64), np.where(found["shared"], found["digest"], found["anchor"]))
        found, by = np.concatenate([found, told]), np.concatenate([by, told["anchor"]])
        bucket = by % np.uint64(buckets)
        order = np.argsort(bucket, kind="stable")
        found, bucket = found[order], bucket[order].astype(np.int32)
        numbers, cuts = np.unique(bucket, return_index=True)
        rows, own = [], []
        for i, j in zip(cuts, [*cuts[1:], len(found)]):
            used, doc = np.unique(found["doc"][i:j], return_inverse=True)
            entries = found[i:j].copy()
            entries["doc"] = doc
            rows.append(_packed_rows(entries))
            own.append(_packed_rows(keys[used]))
        return {"bucket": numbers, "entries": pa.array(rows, pa.binary()), "keys": pa.array(own, pa.binary())}

    def meet(rows: pa.Table) -> pa.Table:
        entries, keys, shift = [], [], 0
        for e, k in zip(rows.column("entries").to_pylist(), rows.column("keys").to_pylist()):
            e, k = _unpacked_rows(e, _ENTRY), _unpacked_rows(k, _KEY)
            e["doc"] += shift
            shift += len(k)
            entries.append(e)
            keys.append(k)
        found, keys = np.concatenate(entries), np.concatenate(keys)
        ids = keys["doc_id"][found["doc"]]
        covered = found["anchor"] == 0
        left = np.flatnonzero(~covered & (found["strings"] > 0))
        covered[left] = _later(found["digest"][left], ids[left])
        # Open: the rest of an anchor that occurs in several documents.
        left = np.flatnonzero(~covered)
        left = left[found["shared"][left] | _in_several(found["anchor"][left], ids[left])]
        found["anchor"][covered] = 0
        return _packed(keys, found, (np.flatnonzero(covered), left[found["strings"][left] > 0]), length, buckets)

    def gather(rows: pa.Table) -> pa.Table:
        keys, sides, shift = [], ([], []), 0
        for k, *packed in zip(*(rows.column(n).to_pylist() for n in ("keys", "spans", "open"))):
            k = _unpacked_rows(k, _KEY)
            for side, x in zip(sides, packed):
                side.append(_unpacked_rows(x, _OPEN))
                side[-1]["doc"] += shift
            shift += len(k)
            keys.append(k)
        keys, number = np.unique(np.concatenate(keys), return_inverse=True)
        packed = []
        for rows_, kind in zip(map(np.concatenate, sides), (_SPAN, _OPEN)):
            doc = number[rows_["doc"]]
            order = np.argsort(doc, kind="stable")
            out = np.zeros(len(rows_), dtype=kind)
            for name in kind.names:
                out[name] = rows_[name][order]
            cuts = np.searchsorted(doc[order], np.arange(len(keys) + 1))
            packed.append([out[i:j] for i, j in zip(cuts[:-1], cuts[1:])])
        return pa.table({
            "doc_id": keys["doc_id"].copy(), "tie": keys["tie"].copy(),
            "spans": pa.array([merge_spans(x).tobytes() for x in packed[0]], pa.binary()),
            "open": pa.array([x.tobytes() for x in packed[1]], pa.binary()),
        })

    entries = map_texts(docs.select("doc_id", "text", "tie"), summarise, "bucket int, entries binary, keys binary")
    met = entries.groupBy("bucket").applyInArrow(meet, "target int, keys binary, spans binary, open binary")
    settled = met.groupBy("target").applyInArrow(gather, "doc_id long, tie long, spans binary, open binary").checkpoint()

    def fetch(part: pa.RecordBatch) -> dict[str, object]:
        values, bounds = units(part.column(1))
        out: dict[str, list] = {"anchor": [], "offset": [], "start": [], "doc_id": [], "tie": [], "units": []}
        for i, (doc, tie, wanted) in enumerate(zip(part.column(0).to_pylist(), part.column(2).to_pylist(), part.column(3).to_pylist())):
            for a, start, end, _, offset in np.frombuffer(wanted, dtype=_OPEN).tolist():
                row = (a - (1 << 64) if a >> 63 else a, offset, start, doc, tie, values[bounds[i] + start : bounds[i] + end].tobytes())
                for name, value in zip(out, row):
                    out[name].append(value)
        kinds = {"units": pa.binary()}
        return {n: pa.array(v, kinds.get(n, pa.int64())) for n, v in out.items()}

    kind = units(pa.array(["x"]))[0].dtype

    def resolve(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("anchor", "ascending"), ("doc_id", "ascending")])
        anchors, ids = rows.column("anchor").to_numpy(), rows.column("doc_id").to_numpy()
        # A document may repeat a stretch within itself; each is looked up once.
        number: dict[tuple, int] = {}
        which = [number.setdefault(x, len(number)) for x in zip(anchors.tolist(), ids.tolist(), rows.column("units").to_pylist())]
        first = np.unique(which, return_index=True)[1]
        flags = matcher(anchors[first], ids[first], [np.frombuffer(x[2], dtype=kind) for x in number], length)
        spans = []
        for start, i in zip(rows.column("start").to_pylist(), which):
            at = np.flatnonzero(flags[i])
            own = np.zeros(len(at), dtype=_SPAN)
            own["start"], own["end"] = start + at, start + at + length
            spans.append(merge_spans(own).tobytes())
        out = pa.table({"doc_id": rows.column("doc_id"), "tie": rows.column("tie"), "spans": pa.array(spans, pa.binary())})
        return out.filter(pa.array([len(x) > 0 for x in spans]))

    asked = _broadcast_if_light(settled.where(F.length("open") > 0).select("doc_id", "tie", "open"), "open")
    fetched = map_texts(
        docs.join(asked, ["doc_id", "tie"]).select("doc_id", "text", "tie", "open"), fetch,
        "anchor long, offset long, start long, doc_id long, tie long, units binary",
    ).withColumn("low", F.lit(0).cast("long")).withColumn("high", F.lit(length - anchor).cast("long")).checkpoint()
    small, spans = _divided(fetched, length, kind.itemsize)
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), fetched.count() // SHARD_ROWS)
    resolved = small.groupBy(F.pmod("anchor", F.lit(shards)).alias("shard")).applyInArrow(resolve, "doc_id long, tie long, spans binary")
    every = settled.select("doc_id", "tie", "spans").unionByName(resolved).unionByName(spans).where(F.length("spans") > 0)
    every = every.groupBy("doc_id", "tie").agg(F.collect_list("spans").alias("spans"))

    def join_up(part: pa.RecordBatch) -> dict[str, object]:
        spans = [merge_spans(np.frombuffer(b"".join(x), dtype=_SPAN)).tobytes() for x in part.column(2).to_pylist()]
        return {"doc_id": part.column(0), "tie": part.column(1), "spans": pa.array(spans, pa.binary())}

    return _map_rows(every, join_up, "doc_id long, tie long, spans binary").checkpoint()


def _divided(rows: DataFrame, length: int, width: int) -> tuple[DataFrame, DataFrame]:
    """Open contexts in groups that fit an index, and the spans of those found to be repeated on the way.

    A string is told by how many units of it lie before the anchor: at least ``low`` and at most
    ``high``. All strings of a group have the units from ``low`` before the anchor's beginning
    to ``length - high`` after it, which is their new anchor. ``width`` is the bytes of a unit.
    """

    def halve(part: pa.RecordBatch) -> dict[str, object]:
        out: dict[str, list] = {n: [] for n in ("core", "offset", "start", "doc_id", "tie", "units", "low", "high", "spans")}
        for offset, start, doc, tie, units, low, high in zip(*(part.column(i).to_pylist() for i in range(7))):
            count, middle = len(units) // width, (low + high + 1) // 2
            for least, most in ((low, middle - 1), (middle, high)):
                begin, end = offset - min(most, offset), offset - max(least, offset - count + length) + length
                if begin + length <= end:
                    span = np.array([(start + begin, start + end)], dtype=_SPAN).tobytes()
                    core = units[(offset - least) * width : (offset - most + length) * width]
                    row = (core, offset - begin, start + begin, doc, tie, units[begin * width : end * width], least, most, span)
                    for name, value in zip(out, row):
                        out[name].append(value)
        return {n: pa.array(v, pa.binary() if n in ("core", "units", "spans") else pa.int64()) for n, v in out.items()}

    columns = ["offset", "start", "doc_id", "tie", "units", "low", "high"]
    schema = "core binary, offset long, start long, doc_id long, tie long, units binary, low long, high long, spans binary"
    small, spans = [], [rows.sparkSession.createDataFrame([], "doc_id long, tie long, spans binary")]
    while True:
        crowded = rows.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > MAX_STRETCHES).select("anchor").checkpoint()
        if crowded.isEmpty():
            return reduce(DataFrame.unionByName, small, rows), reduce(DataFrame.unionByName, spans)
        crowded = broadcast_if_small(crowded)
        small.append(rows.join(crowded, "anchor", "left_anti"))
        halves = (
            _map_rows(rows.join(crowded, "anchor", "left_semi").select(columns), halve, schema)
            .withColumn("anchor", F.xxhash64("core", "low")).withColumn("content", F.xxhash64("units", "offset")).drop("core").checkpoint()
        )
        contents = halves.groupBy("anchor", "content").agg(F.min("doc_id").alias("least")).checkpoint()
        several = contents.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor").checkpoint()
        known = halves.join(broadcast_if_small(contents), ["anchor", "content"])
        spans.append(known.where("doc_id > least").select("doc_id", "tie", "spans"))
        rows = known.where("doc_id = least").join(broadcast_if_small(several), "anchor", "left_semi").select("anchor", *columns).checkpoint()


def _packed(keys: np.ndarray, found: np.ndarray, kinds: tuple[np.ndarray, ...], length: int, targets: int) -> pa.Table:
    """Covered and open contexts with the documents they belong to, a row for each target of documents."""
    target = (keys["tie"].view(np.uint64) % np.uint64(targets)).astype(np.int32)
    out: dict[str, list] = {"target": [], "keys": [], "spans": [], "open": []}
    sides = []
    for rows in kinds:
        rows = rows[np.argsort(target[found["doc"][rows]], kind="stable")]
        side = np.zeros(len(rows), dtype=_OPEN)
        for name in ("anchor", "start", "doc", "offset"):
            side[name] = found[name][rows]
        side["end"] = side["start"] + found["strings"][rows] - 1 + length
        sides.append((side, target[side["doc"]]))
    for t in np.unique(np.concatenate([held for _, held in sides])).tolist():
        own = [side[np.searchsorted(held, t) : np.searchsorted(held, t, side="right")].copy() for side, held in sides]
        used, doc = np.unique(np.concatenate([x["doc"] for x in own]), return_inverse=True)
        for side, numbers in zip(own, np.split(doc, np.cumsum([len(x) for x in own])[:-1])):
            side["doc"] = numbers
        for name, value in zip(out, (t, _packed_rows(keys[used]), *map(_packed_rows, own))):
            out[name].append(value)
    return pa.table({n: pa.array(v, pa.int32() if n == "target" else pa.binary()) for n, v in out.items()})


def _map_rows(df: DataFrame, fn: Callable[[pa.RecordBatch], dict[str, object]], schema: str) -> DataFrame:
    def run(batches):
        for batch in batches:
            out = fn(batch)
            yield pa.RecordBatch.from_arrays(list(out.values()), list(out))

    return df.mapInArrow(run, schema)


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """All documents with their repeated spans, NULL for none."""
    return docs.join(_broadcast_if_light(spans, "spans"), ["doc_id", "tie"], "left").select("doc_id", "text", "spans")


def spans_of(packed: bytes | None) -> np.ndarray:
    return np.frombuffer(packed or b"", dtype=_SPAN)


def keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc_id``, ``text`` and ``tie``; a NULL id counts as larger than any other."""
    last = F.lit((1 << 63) - 1)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return docs.select(F.coalesce(F.col(id_col).cast("long"), last).alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("tie"))


def original_id(column: str = "doc_id"):
    return F.when(F.col(column) != (1 << 63) - 1, F.col(column)).alias(column)
