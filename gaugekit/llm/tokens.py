"""Words and n-grams of many texts at once, as NumPy arrays over one UTF-8 buffer.

Python tasks get texts as Arrow batches. Looking at one text at a time costs an
interpreter round trip per word; here a chunk of texts is one byte array, and
word borders, hashes and n-grams are array operations on it. Texts never share
a word or an n-gram. A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Texts are taken together up to this size; a longer text is a chunk of its own.
CHUNK_BYTES = 1 << 19

# Spark sends texts to Python in batches of at most so many bytes; each task holds a few copies of one.
BATCH_BYTES = 8 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Runs of anything but white space.
SPACED = np.ones(256, dtype=bool)
SPACED[[9, 10, 11, 12, 13, 32]] = False

# Runs of digits, letters a to z and every character beyond ASCII.
TERMS = np.zeros(256, dtype=bool)
TERMS[48:58] = TERMS[97:123] = TERMS[128:] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can pick a bucket."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse modulo 2**64."""
    inverse = pow(_MULTIPLIER, -1, 2**64)
    return tuple(
        np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(size, base, dtype=np.uint64))])
        for base in (_MULTIPLIER, inverse)
    )


class RollingHash:
    """Hashes of any byte ranges of one array, by differences of one running sum."""

    def __init__(self, data: np.ndarray):
        size = max(CHUNK_BYTES, 1 << int(len(data)).bit_length())
        self._power, self._inverse = _powers(size)
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[data] * self._power[: len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def windows(self, width: int) -> np.ndarray:
        """The hash of each range of ``width`` bytes, by its start."""
        n = max(0, len(self._sums) - width)
        return mix((self._sums[width:] - self._sums[:n]) * self._inverse[:n])


class Words:
    """The words of a chunk of texts.

    ``starts`` and ``ends`` are byte positions in ``data``; the words of text
    ``i`` are numbers ``first[i]`` to ``first[i + 1] - 1``.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray, kind: np.ndarray, lower: bool = False):
        self.data = LOWER[data] if lower else data
        self.bounds = bounds
        inside = np.zeros(len(data) + 2, dtype=bool)
        inside[1:-1] = kind[self.data]
        opens, closes = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        filled = bounds[:-1] < bounds[1:]
        edge = bounds[:-1][filled]
        opens[edge] = inside[edge + 1]
        edge = bounds[1:][filled] - 1
        closes[edge] = inside[edge + 1]
        self.starts, self.ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.starts, bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        return RollingHash(self.data).of(self.starts, self.ends)

    @cached_property
    def _sums(self) -> np.ndarray:
        power = _powers(max(CHUNK_BYTES, 1 << len(self.starts).bit_length()))[0]
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.hashes * power[: len(self.starts)])])

    def ranges(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Hashes of ranges of words, by word numbers."""
        inverse = _powers(max(CHUNK_BYTES, 1 << len(self.starts).bit_length()))[1]
        return mix((self._sums[stops] - self._sums[starts]) * inverse[starts])

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @cached_property
    def stops(self) -> np.ndarray:
        """For each word, the number of the first word after its text."""
        return np.repeat(self.first[1:], self.counts)

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of ``n`` consecutive words, and each text's first gram.

        A text of fewer words, but not none, has one gram of all its words.
        """
        number = np.arange(len(self.starts))
        keep = (number + n <= self.stops) | (number == np.repeat(self.first[:-1], self.counts))
        at, stop = number[keep], self.stops[keep]
        total = np.zeros(len(at), dtype=np.uint64)
        padded = np.concatenate([self.hashes, np.zeros(n, dtype=np.uint64)])
        for i in range(n):
            total = total * np.uint64(_MULTIPLIER) + np.where(at + i < stop, padded[at + i], np.uint64(0))
        return mix(total), np.searchsorted(at, self.first)


def per_text(values: np.ndarray, first: np.ndarray, reduce: np.ufunc = np.add, empty=0) -> np.ndarray:
    """``reduce`` over each text's share of ``values``; ``empty`` where a text has none."""
    out = np.full(len(first) - 1, empty, dtype=values.dtype)
    filled = first[:-1] < first[1:]
    if filled.any():
        out[filled] = reduce.reduceat(values, first[:-1][filled])
    return out


def chunks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Pieces of a text column: first row, row after the last, bytes, byte bounds of each text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    n = len(texts)
    if not n:
        return
    kind = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], dtype=kind)[texts.offset : texts.offset + n + 1].astype(np.int64)
    held = texts.buffers()[2]
    data = np.frombuffer(held, dtype=np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, side="right")) - 1)
        stop = min(stop, n)
        yield row, stop, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop


def bound_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batches by bytes: ten thousand rows, the usual limit, can be very long texts."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def map_texts(
    docs: DataFrame,
    compute: Callable[[np.ndarray, np.ndarray], dict[str, object]],
    added: str,
    text: str = "text",
) -> DataFrame:
    """Replace the text column by the columns that ``compute`` returns for each chunk of texts.

    ``compute`` takes the chunk's bytes and byte bounds; ``added`` declares its columns.
    """
    bound_batches(docs.sparkSession)
    kept = [c for c in docs.columns if c != text]
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*kept).schema]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, stop, data, bounds in chunks(batch.column(batch.schema.get_field_index(text))):
                part = batch.slice(row, stop - row)
                columns = {c: part.column(part.schema.get_field_index(c)) for c in kept}
                for name, values in compute(data, bounds).items():
                    columns[name] = values if isinstance(values, pa.Array) else pa.array(values)
                yield pa.RecordBatch.from_pydict(columns)

    return docs.mapInArrow(work, ", ".join([*fields, added]))


def text_column(compute: Callable[[np.ndarray, np.ndarray], dict[str, object]], fields: str, text: str = "text") -> Column:
    """A struct of what ``compute`` returns for each text, beside the columns that a frame has."""

    bound_batches(SparkSession.active())

    @F.arrow_udf(f"struct<{fields}>")
    def run(texts: pa.Array) -> pa.Array:
        parts = []
        for _, _, data, bounds in chunks(texts):
            columns = compute(data, bounds)
            parts.append(pa.StructArray.from_arrays(
                [v if isinstance(v, pa.Array) else pa.array(v) for v in columns.values()], list(columns)
            ))
        return pa.concat_arrays(parts) if parts else pa.nulls(0)

    return run(text)


def list_column(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """An Arrow list column from flat values and each row's first position."""
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values))
