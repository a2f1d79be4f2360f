"""Remove runs of lines that an earlier document, or an earlier part of the same one, already has.

Each text is a sequence of line numbers.  Runs of 1, 2, 4, ... lines are named
by prefix doubling: the name of a run comes from the names of its halves.  Any
run is then told by the pair of names at its start and at its growing offset,
and Spark brings equal pairs together.  Doubling ends where a run has enough
words.  The overlapping repeated runs of a text join to its maximal ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm.textbatch import (JOIN, WHITE, append_columns, byte_class, mix, text_pieces, word_bounds,
                                      word_hashes)
from starledger.session import stored

RUN_WORDS = 50
IN_WORD = byte_class(outside=WHITE)
RUN = "array<struct<name:bigint,check:bigint,start:int,end:int>>"


def line_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each line without its newline, and the first line of each row; an empty row has one line."""
    breaks = np.flatnonzero(data == 0x0A)
    row = np.searchsorted(offsets, breaks, "right") - 1
    starts = np.concatenate([offsets[:-1], breaks + 1])
    ends = np.concatenate([offsets[1:], breaks])
    order = np.lexsort((starts, np.concatenate([np.arange(len(offsets) - 1), row])))
    first = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(offsets) - 1) + 1)])
    starts = starts[order]
    last = np.zeros(len(starts), bool)
    last[first[1:] - 1] = True
    ends = np.empty_like(starts)
    ends[last] = offsets[1:]
    ends[~last] = breaks
    return starts, ends, first


def shortest_runs(upto: np.ndarray, first: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The shortest runs with enough words from each line on, and back from each line.

    ``upto``: words before each line, and in all.  Every longer run is a union
    of such runs inside it.
    """
    lines = np.arange(len(upto) - 1)
    row = np.searchsorted(first, lines, "right") - 1
    end = np.searchsorted(upto, upto[:-1] + words, "left")
    ahead = end <= first[row + 1]
    start = np.searchsorted(upto, upto[1:] - words, "right") - 1
    back = (upto[1:] >= words) & (start >= first[row])
    pairs = np.unique(np.concatenate([np.stack([lines[ahead], end[ahead]], 1),
                                      np.stack([start[back], lines[back] + 1], 1)]), axis=0)
    return pairs[:, 0], pairs[:, 1]


def run_names(lines: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two numbers for each run of lines: names of its leading and trailing 2^k lines, which cover it."""
    lead, trail = np.zeros(len(starts), np.uint64), np.zeros(len(starts), np.uint64)
    size, names = 1, lines
    length = ends - starts
    while size <= length.max(initial=0):
        now = (length >= size) & (length < 2 * size)
        lead[now], trail[now] = names[starts[now]], names[ends[now] - size]
        names = mix(names[:len(names) - size] * JOIN + names[size:])
        size *= 2
    salt = length.astype(np.uint64)
    return mix(lead + salt), mix(trail * JOIN + lead + salt)


def _runs(words: int):
    def compute(texts: pa.Array) -> list[pa.Array]:
        sizes, columns = [], [[], [], [], []]
        for _, data, offsets in text_pieces(texts):
            starts, ends, first = line_bounds(data, offsets)
            upto = np.searchsorted(word_bounds(data, offsets, IN_WORD)[0], np.append(starts, len(data)))
            begin, stop = shortest_runs(upto, first, words)
            name, check = run_names(word_hashes(data, starts, ends), begin, stop)
            row = np.searchsorted(first, begin, "right") - 1
            sizes.append(np.bincount(row, minlength=len(offsets) - 1))
            for column, values in zip(columns, (name.view(np.int64), check.view(np.int64), (begin - first[row]).astype(np.int32),
                                                (stop - first[row]).astype(np.int32))):
                column.append(values)
        offsets = np.concatenate([[0], *sizes]).cumsum().astype(np.int32)
        kinds = (np.int64, np.int64, np.int32, np.int32)
        values = [pa.array(np.concatenate([np.zeros(0, k), *c])) for k, c in zip(kinds, columns)]
        return [pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(values, ["name", "check", "start", "end"]))]
    return compute


def drop_repeated_lines(docs: DataFrame, words: int = RUN_WORDS, id_col: str = "doc_id", text_col: str = "text",
                        ) -> DataFrame:
    """``docs`` with later copies of line runs of ``words`` words or more cut out of the text, and ``n_lines_removed``.

    Copies are ordered by ``id_col`` and place; the first stays whole.  Lines
    must be equal byte for byte.  NULL texts stay NULL, empty ones empty, and a
    text that only repeats others becomes empty.  Rows with the same id and the
    same text are one document and are all cut alike.
    """
    own = F.xxhash64(id_col, text_col)
    listed = append_columns(docs.select(F.col(id_col).alias("id"), own.alias("own"), text_col), text_col,
                            {"runs": RUN}, _runs(words), ["id", "own"])
    runs = stored(listed.select("id", "own", F.explode("runs").alias("r")).select("id", "own", "r.*"), "line-runs")
    place = F.struct("id", "own", "start", "end")
    first = runs.groupBy("name", "check").agg(F.min(place).alias("kept"), F.max(place).alias("last")).where(
        "kept != last").select("name", "check", "kept")
    # A copy that overlaps the first one would cut into what has to stay.
    later = runs.join(first, ["name", "check"]).where(
        (F.col("own") != F.col("kept.own")) | (F.col("start") >= F.col("kept.end")))
    cuts = later.select("own", "start", "end").distinct().groupBy(F.col("own").alias("cut_own")).agg(
        F.collect_list(F.struct("start", "end")).alias("cuts"))
    joined = docs.withColumn("_own", own).join(cuts, F.col("_own") == F.col("cut_own"), "left")
    lines = F.split(F.col(text_col), "\n", -1)
    gone = F.array_distinct(F.flatten(F.transform("cuts", lambda c: F.sequence(c["start"], c["end"] - 1))))
    kept = F.array_join(F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone),
                                    lambda i: F.element_at(lines, i + 1)), "\n")
    cut = F.when(F.col("cuts").isNull(), F.col(text_col)).otherwise(kept)
    return joined.select(*[(cut if c == text_col else F.col(c)).alias(c) for c in docs.columns if c != "n_lines_removed"],
                         F.coalesce(F.size(gone), F.lit(0)).cast("long").alias("n_lines_removed"))


def repeated_lines(spark: SparkSession, base_path: str) -> DataFrame:
    """All documents without the line runs that earlier ones have."""
    docs = spark.read.parquet(f"{base_path}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs)
