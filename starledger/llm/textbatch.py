"""UTF-8 text columns of Arrow batches as flat NumPy arrays: words, word hashes and shingles."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from starledger.session import ship_package

PIECE_BYTES = 1 << 20
WHITE = bytes([0x20, *range(0x09, 0x0E)])
_RANDOM = np.random.Generator(np.random.PCG64(20240229))
#: A random 64-bit value per byte, and the odd base of the rolling word hash.
BYTE_VALUES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xD6E8FEB86659FD93)
JOIN = np.uint64(0xA0761D6478BD642F)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column in one array, and where each row starts and ends (NULL is empty)."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, starts, data = column.buffers()
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(starts, np.int64)[column.offset:column.offset + len(column) + 1]
    content = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return content[offsets[0]:offsets[-1]], offsets - offsets[0]


def row_pieces(offsets: np.ndarray, limit: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of about ``limit`` bytes each; a longer row stands alone."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, min(end, rows)
        row = min(end, rows)


def text_pieces(column: pa.Array, limit: int = PIECE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, bytes, offsets)`` of each piece of a string column."""
    data, offsets = utf8(column)
    for first, last in row_pieces(offsets, limit):
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]


def byte_class(*, outside: bytes) -> np.ndarray:
    """A lookup table that is True for every byte not in ``outside``."""
    table = np.ones(256, bool)
    table[list(outside)] = False
    return table


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z as a-z; every other byte as it is."""
    return data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)


def word_bounds(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every maximal run of word bytes; runs end where their row ends."""
    inside = is_word[data]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    before = np.empty_like(inside)
    before[:1], before[1:] = False, inside[:-1]
    before[edges] = False
    after = np.empty_like(inside)
    after[-1:], after[:-1] = False, inside[1:]
    after[edges - 1] = False
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range."""
    values = (values ^ (values >> np.uint64(32))) * MIX
    return values ^ (values >> np.uint64(29))


_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        steps = np.full(max(size, PIECE_BYTES + 1), base % (1 << 64), np.uint64)
        steps[0] = 1
        table = np.multiply.accumulate(steps)
        if size <= 8 * PIECE_BYTES:
            _powers[base] = table
    return table


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the whole content of each word."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * _power_table(BASE, len(data))[:len(data)], out=sums[1:])
    back = _power_table(pow(BASE, -1, 1 << 64), len(data))
    return mix((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` consecutive words, by the run's first word."""
    count = max(len(words) - size + 1, 0)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total = total * JOIN + words[k:k + count]
    return mix(total)


def append_columns(df: DataFrame, text_col: str, fields: dict[str, str],
                   compute: Callable[[pa.Array], list[pa.Array]], keep: list[str] | None = None) -> DataFrame:
    """``df`` (or its columns in ``keep``) with new columns that ``compute`` makes from whole Arrow batches of texts.

    ``fields`` maps each new name to its Spark type.  A new column takes the
    place of an old one of the same name.
    """
    ship_package(df.sparkSession)
    kept = [c for c in (df.columns if keep is None else keep) if c not in fields]
    new = StructType.fromDDL(", ".join(f"`{name}` {kind}" for name, kind in fields.items()))
    schema = StructType([f for f in df.schema.fields if f.name in kept] + new.fields)
    source = df.select(*[df[c] for c in kept], df[text_col].alias("_text"))

    def run(batches):
        for batch in batches:
            made = compute(batch.column(len(kept)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *made], names=schema.names)

    return source.mapInArrow(run, schema)
