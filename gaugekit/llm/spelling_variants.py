"""Spelling variants: words one letter apart, each led to its most frequent form.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. A bit-sliced index finds them: for each position and letter it holds
the set of words with that letter there, one bit a word. Reading a word letter
by letter, a few bit operations carry forward the set of words that agree so
far and the sets that agree but for one error, at the same position or one
beside it, for all indexed words at once.

One letter changes only one half of a word, so near words share the other half.
Words are therefore indexed by half: groups stay small, and Spark spreads them.
A group of more than ``TILE_WORDS`` words is cut into tiles, of which each pair
meets once; no near pair is lost and no task holds a whole large group.

Words are made of letters below U+0100. A null text has no words. Every row
counts, repeated ones too, and extra columns are ignored. Of near words that are
equally frequent, the smallest in code-point order comes first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_LETTERS = 6
MIN_COUNT = 5
# A word's form is so many times as frequent, or more.
FORM_RATIO = 5

TILE_WORDS = 4096
# A tile of long words holds fewer, so that it never has more letters than this.
TILE_LETTERS = 1 << 18
# Small groups share an index of up to so many words.
PACK_WORDS = 1024

_ALPHABET = "A-Za-zÀ-ÿ"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(docs: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """``doc_id`` and ``word`` for every run of at least ``min_letters`` letters, with A to Z in lower case."""
    runs = F.regexp_extract_all("text", F.lit(f"[{_ALPHABET}]{{{min_letters},}}"), F.lit(0))
    found = docs.select("doc_id", F.explode(runs).alias("word"))
    lowered = F.when(F.col("word").rlike("[A-Z]"), F.translate("word", _UPPER, _LOWER)).otherwise(F.col("word"))
    return found.withColumn("word", lowered)


def count_words(runs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n`` of every word that is long and frequent enough."""
    counted = runs.where(F.length("word") >= min_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counted.where(F.col("n") >= min_count)


def _halves(words: DataFrame) -> DataFrame:
    """Every word under each half that a near word can share.

    ``letters`` is the length of the shorter of two near words: a word meets longer
    and equally long ones under its own length, and shorter ones under one less.
    """
    def half(letters: Column, last: bool) -> Column:
        first = F.floor(letters / 2).cast("int")
        part = F.right("word", letters - first) if last else F.left("word", first)
        return F.struct(letters.alias("letters"), F.lit(last).alias("last"), F.xxhash64(letters, F.lit(last), part).alias("half"))

    size = F.length("word")
    keys = F.array(*(half(letters, last) for letters in (size, size - 1) for last in (False, True)))
    # Words of one letter have no second half to share.
    return words.select("word", "n", F.inline(keys)).where("letters >= 2 or letters = 1 and not last")


def _tiles(words: DataFrame) -> DataFrame:
    """Every word in each tile of its groups, and whether it is looked up there, indexed there or both."""
    keyed = _halves(words)
    most = F.greatest(F.lit(1), F.least(F.lit(TILE_WORDS), F.floor(F.lit(TILE_LETTERS) / F.col("letters"))))
    large = keyed.groupBy("half", "letters").agg(F.count(F.lit(1)).alias("held")).where(F.col("held") > most)
    large = large.select("half", F.ceil(F.col("held") / most).cast("int").alias("parts"))
    keyed = keyed.join(large, "half", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    parts = F.sequence(F.lit(0), F.col("parts") - 1)

    def tile(indexed: Column, sought: Column) -> Column:
        return F.struct(
            F.xxhash64("half", indexed, sought).alias("tile"), (indexed == own).alias("indexed"), (sought == own).alias("sought")
        )

    places = F.concat(
        F.transform(parts, lambda i: tile(own, i)),
        F.transform(F.filter(parts, lambda i: i != own), lambda i: tile(i, own)),
    )
    return keyed.select("letters", "last", F.encode("word", "ISO-8859-1").alias("codes"), "n", F.inline(places))


def _bits(rows: np.ndarray) -> np.ndarray:
    """Rows of truth values as rows of 64-bit words, the first value in the lowest bit."""
    packed = np.packbits(rows, axis=-1, bitorder="little")
    return np.pad(packed, [(0, 0)] * (rows.ndim - 1) + [(0, -packed.shape[-1] % 8)]).view(np.uint64)


class PositionIndex:
    """For each position and letter, the set of words that have the letter there."""

    def __init__(self, letters: np.ndarray, sizes: np.ndarray):
        """``letters`` has a row for each position and a column for each word, 0 after a word's end."""
        self.known = np.unique(letters[letters > 0])
        self.slices = [_bits(row == self.known[:, None]) for row in letters]
        self.sizes = sizes
        self.none = np.zeros((len(self.known) + 1, self.slices[0].shape[1]), dtype=np.uint64)

    def _at(self, position: int, letter: np.ndarray) -> np.ndarray:
        """The words with each given letter at a position; a letter that no word has gives none."""
        if not 0 <= position < len(self.slices):
            return self.none[np.zeros(len(letter), dtype=np.int64)]
        place = np.minimum(np.searchsorted(self.known, letter), len(self.known) - 1)
        return np.where((self.known[place] == letter)[:, None], self.slices[position][place], np.uint64(0))

    def near(self, words: np.ndarray, size: int, other: int, apart: int = 0) -> np.ndarray:
        """The words of ``other`` letters that are one error from each of ``words``, which have ``size`` letters.

        With ``apart``, words that agree in so many first letters are left out.
        """
        agree = np.broadcast_to(_bits(self.sizes == other), (words.shape[1], self.none.shape[1])).copy()
        erred, shared, shift = np.zeros_like(agree), np.zeros_like(agree), other - size
        for at in range(size):
            here = self._at(at, words[at])
            if shift == 0:
                erred = (erred & here) | (agree & ~here)
            elif shift > 0:
                erred = (erred | agree) & self._at(at + 1, words[at])
            else:
                erred = (erred & self._at(at - 1, words[at])) | agree
            agree = agree & here
            if at + 1 == apart:
                shared = agree
        if shift > 0:
            erred = erred | agree
        return erred & ~shared


def _letter_rows(words: pa.Array, positions: int) -> np.ndarray:
    """One row for each position, with the letter of each word there."""
    sizes = pa.compute.binary_length(words).to_numpy()
    flat = np.frombuffer(b"".join(words.to_pylist()), dtype=np.uint8)
    out = np.zeros((positions, len(words)), dtype=np.uint8)
    first = np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[np.arange(len(flat)) - first, np.repeat(np.arange(len(words)), sizes)] = flat
    return out


def _look_up(pack: pa.Table) -> pa.RecordBatch:
    """For each sought word of some tiles, its near words there: their number and the most frequent one."""
    letters, last = pack["letters"][0].as_py(), pack["last"][0].as_py()
    words, tile = pack["codes"].combine_chunks(), pack["tile"].to_numpy()
    indexed, sought = (np.flatnonzero(pack[c].to_numpy()) for c in ("indexed", "sought"))
    out = {"word": [], "n_near": [], "form": [], "form_n": []}
    if len(indexed) and len(sought):
        rows, sizes = _letter_rows(words, letters + 1), pa.compute.binary_length(words).to_numpy()
        index = PositionIndex(rows[:, indexed], sizes[indexed])
        tiles, number = np.unique(tile, return_inverse=True)
        together = _bits(number[indexed] == np.arange(len(tiles))[:, None])
        counts = pack["n"].to_numpy()
        for size, others in ((letters, (letters, letters + 1)), (letters + 1, (letters,))):
            some = sought[sizes[sought] == size]
            if not len(some):
                continue
            found = np.zeros((len(some), index.none.shape[1]), dtype=np.uint64)
            for other in others:
                found |= index.near(rows[:, some], size, other, apart=letters // 2 if last else 0)
            found &= together[number[some]]
            near = np.bitwise_count(found).sum(axis=1)
            some, found, near = some[near > 0], found[near > 0], near[near > 0]
            block = (found != 0).argmax(axis=1)
            held = found[np.arange(len(found)), block]
            lowest = held & (~held + np.uint64(1))
            best = indexed[block * 64 + np.bitwise_count(lowest - np.uint64(1))]
            out["word"].append(some)
            out["form"].append(best)
            out["n_near"].append(near.astype(np.int64))
            out["form_n"].append(counts[best])
    flat = {c: np.concatenate(v) if v else np.zeros(0, np.int64) for c, v in out.items()}
    return pa.RecordBatch.from_pydict({c: words.take(pa.array(v)) if c in ("word", "form") else pa.array(v) for c, v in flat.items()})


def _packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted rows in tables of whole tiles with one word length, of ``PACK_WORDS`` rows unless a tile has more."""
    held: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = (table if held is None else pa.concat_tables([held, table])).combine_chunks()
        tile = held["tile"].to_numpy()
        kind = held["letters"].to_numpy() * 2 + held["last"].to_numpy()
        borders = np.flatnonzero((tile[1:] != tile[:-1]) | (kind[1:] != kind[:-1])) + 1
        start = 0
        for border, after in zip(borders.tolist(), [*borders[1:].tolist(), len(tile)], strict=True):
            if after - start > PACK_WORDS or kind[border] != kind[start]:
                yield held.slice(start, border - start)
                start = border
        held = held.slice(start)
    if held is not None and len(held):
        yield held


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n_near`` and the most frequent near word, ``form`` with ``form_n``, for each word that has near ones.

    ``words`` has distinct ``word`` and ``n``.
    """
    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pack in _packs(batches):
            yield _look_up(pack)

    order = ("letters", "last", "tile", F.desc("n"), "codes")
    tiles = _tiles(words).repartition("tile").sortWithinPartitions(*order)
    found = tiles.mapInArrow(look_up, "word binary, n_near long, form binary, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("order"), F.decode("form", "ISO-8859-1").alias("form")))
    return found.groupBy(F.decode("word", "ISO-8859-1").alias("word")).agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.form").alias("form"), (-F.col("best.order")).alias("form_n")
    )


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word that ``form`` leads to, for each word with a form.

    Each step doubles how far a word has looked; forms grow in frequency, so none leads back.
    """
    ahead = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = ahead.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.isnotnull("next").alias("moved"))
        further = further.checkpoint()
        if not further.where("moved").limit(1).count():
            return ahead
        ahead = further.drop("moved")


def group_variants(runs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, ratio: int = FORM_RATIO) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` of every word that is long and frequent enough.

    ``runs`` has a ``word`` for each occurrence. The form is the most frequent near
    word, if it is at least ``ratio`` times as frequent, else null; the root is
    where forms lead, or the word itself.
    """
    words = count_words(runs, min_letters, min_count).checkpoint()
    leads = F.col("form_n") >= ratio * F.col("n")
    known = words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(leads, F.col("form")).alias("form"), F.when(leads, F.col("form_n")).alias("form_n"),
    ).checkpoint()
    rooted = known.join(roots(known.where("form is not null")), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
