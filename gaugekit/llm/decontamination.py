"""Benchmark decontamination: which document words stand in a passage of a test item.

Both sides are lower-cased (A to Z) and cut into words. Each run of ``WINDOW``
consecutive words of an item is a pattern; an item of fewer words, but not none,
is one pattern. Patterns are searched in the manner of Wu and Manber, with words
as letters: a table over word pairs says how far a search position can jump
before a pattern may end there, positions that cannot jump look up the patterns
with the same last and first pair, and those are compared word for word.

Benchmarks of any size work: patterns are searched in blocks of bounded size,
one after the other, each against all documents. Null texts have no words; items
with a null id or text are no patterns.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugekit.llm.tokens import TERMS, Words, chunks, map_texts, mix, text_column

WINDOW = 10
BLOCK_PATTERNS = 200_000

_TABLE_BITS = 22
# So many possible pattern ends are searched by one cursor; all cursors of a chunk move together.
_STRETCH = 256


def _pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * np.uint64(3) + second)


def _phrase(words: Words, start: int, stop: int) -> bytes:
    return b" ".join(words.data[words.starts[i] : words.ends[i]].tobytes() for i in range(start, stop))


class PatternTable:
    """Shift table and suffix buckets for patterns of one length in words."""

    def __init__(self, length: int, patterns: dict[bytes, list[str]]):
        self.length, self.patterns = length, patterns
        (_, _, data, bounds), = chunks(pa.array([b" ".join(patterns)], pa.binary()))
        hashes = Words(data, bounds, TERMS).hashes.reshape(-1, length)
        # A pattern of one word has no pair; its word stands for both.
        self._reach = min(2, length)
        blocks = hashes if self._reach == 1 else _pair(hashes[:, :-1], hashes[:, 1:])
        self.shift = np.full(1 << _TABLE_BITS, blocks.shape[1], dtype=np.int16)
        for i in range(blocks.shape[1]):
            np.minimum.at(self.shift, self._slot(blocks[:, i]), blocks.shape[1] - 1 - i)
        self.ends = np.unique(_pair(blocks[:, 0], blocks[:, -1]))

    @staticmethod
    def _slot(block: np.ndarray) -> np.ndarray:
        return (block >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)

    def _block(self, hashes: np.ndarray, last: np.ndarray) -> np.ndarray:
        return hashes[last] if self._reach == 1 else _pair(hashes[last - 1], hashes[last])

    def find(self, words: Words) -> Iterable[tuple[int, list[str]]]:
        """First word and items of every occurrence."""
        number = np.arange(len(words.starts))
        offset = number - np.repeat(words.first[:-1], words.counts) - (self.length - 1)
        at = number[(offset >= 0) & (offset % _STRETCH == 0)]
        stop = np.minimum(at + _STRETCH, words.stops[at])
        found = []
        while len(at):
            step = self.shift[self._slot(self._block(words.hashes, at))]
            found.append(at[step == 0])
            at = at + np.maximum(step, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        if not found:
            return
        last = np.sort(np.concatenate(found))
        head = self._block(words.hashes, last - self.length + self._reach)
        both = _pair(head, self._block(words.hashes, last))
        slot = np.minimum(np.searchsorted(self.ends, both), len(self.ends) - 1)
        for start in (last[self.ends[slot] == both] - self.length + 1).tolist():
            if items := self.patterns.get(_phrase(words, start, start + self.length)):
                yield start, items


def item_patterns(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``item`` (the id as text), ``length`` in words and ``pattern`` of every window of every item."""

    def windows(data: np.ndarray, bounds: np.ndarray) -> dict[str, object]:
        words = Words(data, bounds, TERMS, lower=True)
        patterns = []
        for first, stop in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
            starts = range(first, max(stop - window, first) + 1) if stop > first else ()
            patterns.append([_phrase(words, i, min(i + window, stop)) for i in starts])
        return {"patterns": pa.array(patterns, pa.list_(pa.string()))}

    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").dropna()
    exploded = map_texts(items, windows, "patterns array<string>").select("item", F.explode("patterns").alias("pattern"))
    return exploded.distinct().withColumn("length", F.size(F.split("pattern", " ")))


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block: int = BLOCK_PATTERNS) -> DataFrame:
    """``docs`` with ``_words``, ``_spans`` (word ranges of occurrences) and ``_items`` (their items)."""
    spark = docs.sparkSession
    patterns = item_patterns(benchmark, window).checkpoint()
    blocks = max(1, -(-patterns.count() // block))
    spans = F.array().cast("array<struct<start:int,stop:int>>")
    frame = docs.withColumns({"_words": F.lit(0), "_spans": spans, "_items": F.array().cast("array<string>")})
    for number in range(blocks):
        if number:
            frame = frame.checkpoint()
        held: dict[int, dict[bytes, list[str]]] = defaultdict(lambda: defaultdict(list))
        for row in patterns.where(F.pmod(F.xxhash64("pattern"), F.lit(blocks)) == number).collect():
            held[row.length][row.pattern.encode()].append(row.item)
        shared = spark.sparkContext.broadcast({n: dict(of) for n, of in held.items()})
        frame = _search(frame, shared)
    return frame


def _search(frame: DataFrame, shared) -> DataFrame:
    tables: list[PatternTable] = []

    def search(data: np.ndarray, bounds: np.ndarray) -> dict[str, object]:
        if not tables:
            tables.extend(PatternTable(n, of) for n, of in shared.value.items())
        words = Words(data, bounds, TERMS, lower=True)
        spans: list[list[dict[str, int]]] = [[] for _ in range(len(bounds) - 1)]
        items: list[set[str]] = [set() for _ in range(len(bounds) - 1)]
        for table in tables:
            for start, held in table.find(words):
                text = int(np.searchsorted(words.first, start, side="right")) - 1
                begin = start - int(words.first[text])
                if spans[text] and begin <= spans[text][-1]["stop"] and begin >= spans[text][-1]["start"]:
                    spans[text][-1]["stop"] = max(begin + table.length, spans[text][-1]["stop"])
                else:
                    spans[text].append({"start": begin, "stop": begin + table.length})
                items[text].update(held)
        kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
        return {
            "_found": pa.array(spans, kind),
            "_held": pa.array([sorted(x) for x in items], pa.list_(pa.string())),
            "_size": words.counts.astype(np.int32),
        }

    fields = "_found: array<struct<start:int,stop:int>>, _held: array<string>, _size: int"
    return frame.withColumn("_hits", text_column(search, fields)).withColumns({
        "_words": F.col("_hits._size"),
        "_spans": F.concat("_spans", "_hits._found"),
        "_items": F.array_union("_items", "_hits._held"),
    }).drop("_hits")


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block: int = BLOCK_PATTERNS) -> DataFrame:
    """Per document: words, words hit, items found with a digest of their ids, and the verdict."""
    found = find_passages(docs.select("doc_id", "text"), benchmark, window, block)
    hit = F.array_distinct(F.flatten(F.transform("_spans", lambda s: F.sequence(s["start"], s["stop"] - 1))))
    return found.select(
        "doc_id",
        F.col("_words").cast("long").alias("n_words"),
        F.size(hit).cast("long").alias("n_hit"),
        F.size("_items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("_items"), ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("_spans") > 0).alias("contaminated"),
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark passage occurs, with all their columns."""
    found = find_passages(docs, benchmark)
    return found.where(F.size("_spans") == 0).select(*(F.col(f"`{c}`") for c in docs.columns))
