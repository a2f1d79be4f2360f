"""Remove every long byte string that occurs more than once in a collection of texts.

Substrings are named by prefix doubling: the name of 2n bytes comes from the
names of its two halves, so a position gets the names of ever longer strings at
growing offsets.  Spark brings equal names together.  Positions whose string is
unique drop out, the others go on to longer strings until these have the full
length.

Not every byte needs a row.  Each string of full length is found by its anchor,
the position in it with the smallest name, and neighbouring strings mostly share
their anchor.  Strings of an anchor that repeat together are settled at once.
Where others share only part of them, one copy of each different content is
split into smaller groups, down to single strings.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm.textbatch import JOIN, PIECE_BYTES, append_columns, mix, row_pieces, text_pieces
from starledger.session import ship_package, stored

LENGTH = 400
#: Most strings of neighbouring starts that stay together in each later step.
GROUPS = (32, 8, 1)
PLACE_BITS = 22
#: Bytes of short texts named at a time, so that their 64-bit names stay in a core's cache.
CACHE_BYTES = 1 << 17
ANCHOR = "array<struct<name:bigint,whole:bigint,first:int,last:int,anchor:int>>"
FIELDS = ("name", "whole", "first", "last", "anchor")
KINDS = (np.int64, np.int64, np.int32, np.int32, np.int32)


class Names:
    """Names of all substrings whose length is a power of two up to ``length``, and of any longer one from two of them."""

    def __init__(self, data: np.ndarray, length: int):
        eights = np.ndarray((max(len(data) - 7, 0),), "<u8", buffer=np.ascontiguousarray(data), strides=(1,))
        self.top, self.core = 1 << length.bit_length() - 1, 1 << max(3, length.bit_length() - 3)
        names, size = mix(eights ^ JOIN), 8
        self.cores = names
        while size < self.top:
            names = mix(names[:-size] * JOIN + names[size:]) if len(names) > size else names[:0]
            size *= 2
            if size == self.core:
                self.cores = names
        self.names = names

    def of(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Names of the strings of one length from ``top`` to twice that."""
        return mix(self.names[starts] * JOIN + (self.names[starts + (length - self.top)] ^ np.uint64(length)))


def window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return np.minimum(values[:len(values) - (width - size)], values[width - size:]) if width > size else values


def parts(column: pa.Array, length: int):
    """Pieces of texts; a very long text comes in parts that overlap by a string."""
    for row, data, offsets in text_pieces(column, CACHE_BYTES):
        for start in range(0, len(data), PIECE_BYTES) if len(offsets) == 2 else [0]:
            yield (row, start, data[start:start + PIECE_BYTES + length - 1], None) if len(offsets) == 2 else (row, 0, data, offsets)


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """For each run of string starts with one anchor: its row, and the values of ``FIELDS`` within the data."""
    if len(data) < length:
        return np.zeros(0, np.int64), [np.zeros(0, k) for k in KINDS]
    names = Names(data, length)
    mask = np.uint64((1 << PLACE_BITS) - 1)
    places = np.arange(len(names.cores), dtype=np.uint64)
    least = window_minimum(names.cores & ~mask | places, length - names.core + 1)
    change = np.zeros(len(data) + 1, np.int64)
    np.add.at(change, offsets[:-1], 1)
    np.add.at(change, np.maximum(offsets[:-1], offsets[1:] - length + 1), -1)
    starts = np.flatnonzero(np.cumsum(change)[:len(least)] > 0)
    anchor = (least[starts] & mask).astype(np.int64)
    begin = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]])) if len(starts) else starts
    first, anchor = starts[begin], anchor[begin]
    last = starts[np.append(begin[1:], len(starts)) - 1] if len(starts) else starts
    return np.searchsorted(offsets, first, "right") - 1, [
        names.cores[anchor].view(np.int64), union_names(names, first, last, anchor, length).view(np.int64), first, last, anchor]


def union_names(names: Names, first: np.ndarray, last: np.ndarray, anchor: np.ndarray, length: int) -> np.ndarray:
    """Names of all bytes that the strings from ``first`` to ``last`` cover, with the anchor's place in them."""
    shape = ((last - first) << 20 | (anchor - first)).astype(np.uint64)
    return mix(names.of(first, length) * JOIN + names.of(last, length) + mix(shape))


def _anchors(length: int):
    def compute(texts: pa.Array) -> list[pa.Array]:
        counts, columns = np.zeros(len(texts), np.int64), [[] for _ in FIELDS]
        for row, start, data, offsets in parts(texts, length):
            own, values = anchors(data, np.array([0, len(data)]) if offsets is None else offsets, length)
            begin = start if offsets is None else -offsets[own]
            counts += np.bincount(own + row, minlength=len(texts))
            for k, (column, value) in enumerate(zip(columns, values)):
                column.append(value if k < 2 else (value + begin).astype(np.int32))
        values = [pa.array(np.concatenate([np.zeros(0, k), *c])) for k, c in zip(KINDS, columns)]
        return [pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)).astype(np.int32),
                                         pa.StructArray.from_arrays(values, FIELDS))]
    return compute


def settle(groups: DataFrame, label: str) -> tuple[DataFrame, DataFrame]:
    """Of groups of strings those that repeat as a whole, and those of which only some may repeat.

    ``known`` groups repeat for sure; they only show which of the others do.
    """
    again = groups.groupBy("name").agg(F.count("*").alias("copies"), F.min("whole").alias("x"), F.max("whole").alias("y"),
                                       F.min("known").alias("over"))
    live = stored(groups.join(again.where("copies > 1 AND NOT over").select("name", (F.col("x") == F.col("y")).alias("alike")),
                              "name"), label)
    return live.where("alike AND NOT known"), live.where("NOT alike")


def one_of_each(groups: DataFrame, label: str) -> tuple[DataFrame, DataFrame]:
    """Of groups of strings those that repeat as a whole, and one group of each content, ``known`` where it repeats."""
    # All columns are taken from the same row, as in dropDuplicates.
    contents = stored(groups.groupBy("name", "whole").agg(
        (F.count("*") > 1).alias("known"), *[F.first(c).alias(c) for c in ("own", "first", "last", "anchor")]), label)
    return groups.join(contents.where("known").select("name", "whole"), ["name", "whole"], "left_semi"), contents


def _cut_out(length: int):
    """The bytes around each anchor that is not settled."""
    def run(batches):
        for batch in batches:
            rows = []
            for own, text, groups in zip(*(batch.column(k) for k in range(3))):
                raw = text.as_buffer()
                rows += [(own.as_py(), g["first"], g["last"], g["anchor"], g["known"], raw[g["first"]:g["last"] + length].to_pybytes())
                         for g in groups.as_py()]
                if len(rows) >= 20_000:
                    yield _context_batch(rows)
                    rows = []
            yield _context_batch(rows)
    return run


def _context_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * 6
    kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.bool_(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                      names=["own", "first", "last", "anchor", "known", "bytes"])


def _smaller_groups(length: int, width: int):
    """Groups of at most ``width`` strings, by their distance from the anchor; only those in ``wanted`` where it is given."""
    def run(batches):
        for whole in batches:
            sizes = np.append(0, np.cumsum(pc.binary_length(whole.column(5)).to_numpy(), dtype=np.int64))
            for start, stop in row_pieces(sizes, CACHE_BYTES):
                batch = whole.slice(start, stop - start)
                own, first, last, anchor = (batch.column(k).to_numpy() for k in range(4))
                known = batch.column(4).to_numpy(zero_copy_only=False)
                content = [b.as_buffer() for b in batch.column(5)]
                begin = np.cumsum([0] + [len(b) for b in content])
                names = Names(np.frombuffer(b"".join(content), np.uint8), length)
                if batch.num_columns > 6:
                    spans = [(k, s["first"], s["last"]) for k, x in enumerate(batch.column(6)) for s in x.as_py()]
                    row, low, high = np.array(spans, np.int64).reshape(-1, 3).T
                else:
                    row, low, high = np.arange(len(own)), first.astype(np.int64), last.astype(np.int64)
                size = high - low + 1
                row = np.repeat(row, size)
                at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(low, size)
                group = (anchor[row] - at) // width
                edge = np.flatnonzero(np.concatenate([[True], (group[1:] != group[:-1]) | (row[1:] != row[:-1])])) if len(at) else at
                row, group, a, b = row[edge], group[edge], at[edge], at[np.append(edge[1:], len(at)) - 1] if len(at) else at
                shift = begin[row] - first[row]
                # These bytes are part of every string of a full group.
                core = anchor[row] - group * width + shift
                name = mix(names.of(core, length - width + 1) + group.astype(np.uint64))
                joint = union_names(names, a + shift, b + shift, anchor[row] + shift, length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own[row]), pa.array(first[row]), pa.array(name.view(np.int64)), pa.array(joint.view(np.int64)),
                     pa.array(a.astype(np.int32)), pa.array(b.astype(np.int32)), pa.array(known[row])],
                    names=["own", "context", "name", "whole", "first", "last", "known"])
    return run


def covered(row: np.ndarray, first: np.ndarray, last: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Row, start and end of the maximal byte spans that strings from ``first`` to ``last`` cover."""
    order = np.lexsort((first, row))
    row, first, end = row[order], first[order].astype(np.int64), last[order].astype(np.int64) + length
    reach = np.maximum.accumulate(end + (row << 40)) if len(row) else end
    new = np.flatnonzero(np.concatenate([[True], first[1:] + (row[1:] << 40) > reach[:-1]])) if len(row) else row
    stop = reach[np.append(new[1:], len(row)) - 1] if len(row) else reach
    return row[new], first[new], stop - (row[new] << 40)


def _remove(length: int):
    def compute(rows: pa.Array) -> list[pa.Array]:
        runs = pc.fill_null(rows.field("runs"), [])
        flat = runs.flatten()
        row = np.repeat(np.arange(len(runs)), pc.list_value_length(runs).to_numpy(zero_copy_only=False))
        row, start, end = covered(row, *(flat.field(k).to_numpy() for k in range(2)), length)
        place = np.searchsorted(row, np.arange(len(runs) + 1))
        kept = []
        for text, a, b in zip(rows.field("text"), place[:-1].tolist(), place[1:].tolist()):
            if a == b:
                kept.append(text.as_py())
                continue
            raw, edges = text.as_buffer().to_pybytes(), [0, *np.stack([start[a:b], end[a:b]], 1).ravel().tolist(), None]
            kept.append(b"".join(raw[x:y] for x, y in zip(edges[::2], edges[1::2])))
        spans = pa.StructArray.from_arrays([pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32))], ["start", "end"])
        removed = np.bincount(row, end - start, len(runs)).astype(np.int64)
        return [pa.array(kept, pa.binary()), pa.array(removed), pa.ListArray.from_arrays(place.astype(np.int32), spans)]
    return compute


def drop_repeated_bytes(docs: DataFrame, length: int = LENGTH, text_col: str = "text",
                        keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``kept`` (the remaining bytes), ``n_removed`` and ``removed_spans``.

    A byte goes when any string of ``length`` bytes (64 or more) that covers it
    also starts anywhere else, in its own text or another; all copies go.
    Strings are judged on the input and never cross texts.  NULL counts as an
    empty text.  Each row is a text of its own, so repeated rows of ``length``
    bytes or more remove each other.
    """
    ship_package(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.xxhash64(text).alias("own"), text.alias("text"))
    listed = append_columns(texts, "text", {"groups": ANCHOR}, _anchors(length), ["own"])
    groups = stored(listed.select("own", F.explode("groups").alias("g")).select("own", "g.*", F.lit(False).alias("known")),
                    "string-anchors")
    repeated, open_groups = settle(groups, "anchor-groups")
    copied, contents = one_of_each(open_groups, "anchor-contents")

    around = contents.groupBy("own").agg(F.collect_list(F.struct("first", "last", "anchor", "known")).alias("groups"))
    contexts = stored(texts.dropDuplicates(["own"]).join(around, "own").select("own", F.col("text").cast("binary"), "groups").mapInArrow(
        _cut_out(length), "own bigint, first int, last int, anchor int, known boolean, bytes binary"), "string-contexts")
    form = "own bigint, context int, name bigint, whole bigint, first int, last int, known boolean"
    settled, source = [repeated.select("own", "first", "last"), copied.select("own", "first", "last")], contexts
    for width in GROUPS:
        done, left = settle(source.mapInArrow(_smaller_groups(length, width), form), f"string-groups-{width}")
        settled.append(done.select("own", "first", "last"))
        wanted = left.select("own", "context", "first", "last").distinct().groupBy(
            "own", F.col("context").alias("first")).agg(F.collect_list(F.struct(F.col("first").alias("first"), "last")).alias("wanted"))
        source = contexts.join(wanted, ["own", "first"]).select(*contexts.columns, "wanted")

    runs = reduce(DataFrame.unionByName, settled).distinct().groupBy("own").agg(
        F.collect_list(F.struct("first", "last")).alias("runs"))
    joined = docs.withColumn("_own", F.xxhash64(text)).join(runs.withColumnRenamed("own", "_of"), F.col("_own") == F.col("_of"), "left")
    source = joined.select(*docs.columns, F.struct(text.cast("binary").alias("text"), "runs").alias("_cut"))
    return append_columns(source, "_cut", {"kept": "binary", "n_removed": "bigint",
                                           "removed_spans": "array<struct<start:int,end:int>>"}, _remove(length),
                          docs.columns if keep is None else keep)


def repeated_strings(spark: SparkSession, base_path: str) -> DataFrame:
    """All documents without the long byte strings that occur more than once."""
    docs = spark.read.parquet(f"{base_path}/documents.parquet").select("doc_id", "text")
    return drop_repeated_bytes(docs, keep=["doc_id"]).select(
        "doc_id", (F.octet_length("kept") + F.col("n_removed")).alias("n_bytes"), "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
