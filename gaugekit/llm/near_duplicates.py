"""Near-duplicate texts: a similarity join on word n-grams by MinHash banding.

A text is the set of its runs of ``GRAM`` words (lower-cased A to Z; a text of fewer
words is one run). Two texts are linked when their sets' Jaccard similarity is at
least ``SIMILARITY``. Candidates share a band: ``rows`` minima of hashed n-grams.
``bands_for`` picks the number of bands that finds a pair at the threshold with the
wanted recall. Candidates are then compared on their full n-gram sets.

Equal word sequences are one node from the start, so thousands of copies cost one
comparison. Other groups are compared in tiles of bounded size: a tile holds two
slices of a group, counts links by a matrix product, and returns one row for each
text, so neither pairs nor groups are ever gathered. Null texts and texts without
words are linked to nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugekit.llm.frames import components, join_small
from gaugekit.llm.tokens import TERMS, Words, map_texts, mix, per_text

GRAM = 5
SIMILARITY = (4, 5)
BAND_ROWS = 5
RECALL = 0.9999

# A tile compares two slices of about so many texts each.
SLICE = 256
_COLUMNS = 4096


def bands_for(recall: float, rows: int, similarity: float) -> int:
    """The fewest bands that find a pair of this similarity with this probability."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))


def _sequence_key(grams: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A hash of each text's n-grams in order."""
    place = np.arange(len(grams)) - np.repeat(first[:-1], np.diff(first))
    return per_text(mix(grams + place.astype(np.uint64)), first).view(np.int64)


def _signatures(bands: int, rows: int):
    factors = np.random.default_rng(11).integers(1, 2**63, bands * rows, dtype=np.uint64) | np.uint64(1)

    def sign(data: np.ndarray, bounds: np.ndarray) -> dict[str, object]:
        words = Words(data, bounds, TERMS, lower=True)
        grams, first = words.grams(GRAM)
        key = _sequence_key(grams, first)
        held = np.empty((len(key), bands), dtype=np.uint64)
        for band in range(bands):
            code = np.full(len(key), band, dtype=np.uint64)
            for factor in factors[band * rows : (band + 1) * rows]:
                code = mix(code + per_text(grams * factor, first, np.minimum))
            held[:, band] = code
        offsets = np.arange(len(key) + 1, dtype=np.int32) * bands
        return {
            "_key": pa.array(key, mask=words.counts == 0),
            "_bands": pa.ListArray.from_arrays(pa.array(offsets), pa.array(held.view(np.int64).ravel())),
        }

    return sign


def _compare(sets: list[np.ndarray], part: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each text of a tile: the first text it is connected to, and the weight of its links."""
    n = len(sets)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    codes, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    owner, column = owner[shared], (np.cumsum(count > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((n, n), dtype=np.float32)
    for low in range(0, int((count > 1).sum()), _COLUMNS):
        a, b = np.searchsorted(column, [low, low + _COLUMNS])
        held = np.zeros((n, _COLUMNS), dtype=np.float32)
        held[owner[a:b], column[a:b] - low] = 1
        common += held @ held.T
    size = np.array([len(s) for s in sets])
    union = size[:, None] + size[None, :] - common
    linked = SIMILARITY[1] * common >= SIMILARITY[0] * union
    np.fill_diagonal(linked, False)
    if part.any():
        # A tile of two slices counts the links between them; each slice has a tile of its own.
        linked &= part[:, None] != part[None, :]
    root = np.arange(n)
    while True:
        least = np.minimum(root, np.where(linked, root[None, :], n).min(axis=1))
        if (least == root).all():
            return root, linked @ weight
        root = least[least]


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found: dict[str, list[np.ndarray]] = {"_key": [], "root": [], "links": []}
        for tile in batch.column("members"):
            held = tile.values
            grams = held.field("grams")
            # Rows that repeat an id and a text come as often as they do.
            keys, rows = np.unique(held.field("key").to_numpy(), return_index=True)
            part, copies = held.field("part").to_numpy()[rows], held.field("copies").to_numpy()[rows]
            flat, at = grams.flatten().to_numpy(), grams.offsets.to_numpy() - grams.offsets[0].as_py()
            root, links = _compare([flat[at[r] : at[r + 1]] for r in rows], part - part.min(), copies)
            for name, values in (("_key", keys), ("root", keys[root]), ("links", links)):
                found[name].append(values)
        yield pa.RecordBatch.from_pydict({k: np.concatenate(v).astype(np.int64) for k, v in found.items()})


def near_classes(texts: DataFrame, ids: Sequence[str], rows: int = BAND_ROWS, recall: float = RECALL) -> DataFrame:
    """Each row of ``texts`` (``ids`` and ``text``) with the class it belongs to.

    Adds ``_key`` (null without words), ``_class`` (equal for connected texts), and
    ``_links``, the number of other rows whose text is similar.
    """
    bands = bands_for(recall, rows, SIMILARITY[0] / SIMILARITY[1])
    signed = map_texts(texts.select(*ids, "text"), _signatures(bands, rows), "_key long, _bands array<long>").checkpoint()
    keyed = signed.select(*ids, "_key")
    banded = signed.where("_key is not null").select("_key", F.explode("_bands").alias("band"))
    met = banded.groupBy("band").agg(F.min("_key").alias("a"), F.max("_key").alias("most")).where("a < most")
    candidates = components(banded.join(met, "band").select("a", F.col("_key").alias("b")).where("a < b"))
    groups = candidates.select(F.col("node").alias("_key"), F.col("root").alias("group"))
    groups = groups.union(candidates.select(F.col("root"), F.col("root")).distinct()).checkpoint()
    linked = _links(texts, ids, keyed, groups)
    classes = components(linked.select(F.col("root").alias("a"), F.col("_key").alias("b")))
    degree = linked.groupBy("_key").agg(F.sum("links").alias("links"))
    copies = keyed.where("_key is not null").groupBy("_key").agg((F.count(F.lit(1)) - 1).alias("copies")).where("copies > 0")
    known = degree.join(copies, "_key", "full").join(classes.withColumnRenamed("node", "_key"), "_key", "left")
    known = known.select(
        F.col("_key").alias("_known"), "root", (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(0))).alias("links")
    ).checkpoint()
    return join_small(keyed, known, F.col("_key") == F.col("_known"), "left").select(
        *ids, "_key", F.coalesce("root", "_key").alias("_class"), F.coalesce("links", F.lit(0)).alias("_links")
    )


def _links(texts: DataFrame, ids: Sequence[str], keyed: DataFrame, groups: DataFrame) -> DataFrame:
    """Verified links within candidate groups: ``_key``, ``root`` (a connected text) and ``links``, by tile."""
    first = F.min(F.struct(*ids)).alias("first")
    members = join_small(keyed, groups, "_key").groupBy("_key", "group").agg(first, F.count(F.lit(1)).alias("copies"))
    named = [F.col(f"first.{c}").alias(f"_{i}") for i, c in enumerate(ids)]
    members = members.select("_key", "group", "copies", *named).checkpoint()
    slices = F.ceil(F.count(F.lit(1)) / SLICE).cast("int").alias("slices")
    sizes = members.groupBy("group").agg(slices)

    def grams(data: np.ndarray, bounds: np.ndarray) -> dict[str, object]:
        codes, at = Words(data, bounds, TERMS, lower=True).grams(GRAM)
        key = _sequence_key(codes, at)
        sets = [np.unique(codes[a:b]).view(np.int64) for a, b in zip(at[:-1], at[1:], strict=True)]
        offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
        return {"found": key, "grams": pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(sets)))}

    same = [F.col(c).eqNullSafe(F.col(f"_{i}")) for i, c in enumerate(ids)]
    on = same[0]
    for condition in same[1:]:
        on = on & condition
    held = join_small(texts.select(*ids, "text"), members, on).select("_key", "group", "copies", "text")
    sets = map_texts(held, grams, "found long, grams array<long>").where("found = _key").join(sizes, "group")
    part = F.pmod(F.xxhash64("_key"), F.col("slices")).cast("int")
    tiles = sets.withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    member = F.struct(F.col("_key").alias("key"), "part", "copies", "grams")
    gathered = tiles.groupBy("group", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")).agg(
        F.collect_list(member).alias("members")
    )
    return gathered.select("members").mapInArrow(_verify, "_key long, root long, links long").checkpoint()


def duplicate_classes(docs: DataFrame) -> DataFrame:
    """Per document: the smallest ``doc_id`` of its class, and its number of links to other documents."""
    found = near_classes(docs, ["doc_id"]).checkpoint()
    least = found.where("_class is not null").groupBy(F.col("_class").alias("_in")).agg(F.min("doc_id").alias("least"), F.count(F.lit(1)).alias("n"))
    least = least.where("n > 1").checkpoint()
    return join_small(found, least, F.col("_class") == F.col("_in"), "left").select(
        "doc_id", F.coalesce("least", "doc_id").alias("class_id"), F.col("_links").alias("n_links")
    )


def one_of_each(docs: DataFrame) -> DataFrame:
    """The document with the smallest id of each class, with all its columns.

    Of rows that repeat an id and a text, one stays. Documents without words all stay.
    Different texts of one id are documents of their own.
    """
    found = near_classes(docs.withColumn("_text", F.xxhash64("text")), ["doc_id", "_text"]).checkpoint()
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_text")
    least = found.where("_class is not null").groupBy(F.col("_class").alias("_in")).agg(
        F.min(place).alias("least"), F.count(F.lit(1)).alias("n")
    )
    grouped = join_small(found, least.where("n > 1").checkpoint(), F.col("_class") == F.col("_in"))
    named = [F.col("doc_id").alias("_id"), F.col("_text").alias("_of")]
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_of"))
    dropped = grouped.where(place > F.col("least")).select(*named).distinct().checkpoint()
    kept = join_small(docs, dropped, same, "left_anti")
    repeated = grouped.where(place == F.col("least")).groupBy(*named).count().where("count > 1").checkpoint()
    once = join_small(kept, repeated, same, "left_anti")
    again = join_small(kept, repeated, same, "left_semi")
    return once.union(again.dropDuplicates(["doc_id", "text"]))
