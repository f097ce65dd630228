"""Ranked lexical search: the best documents for each of a set of items, by branch and bound on a document tree.

Only the items' terms matter, so a document becomes a short vector of those it
holds, most frequent term first. Sorted, such vectors form a tree: documents
that begin with the same terms share a path. Each branch knows the highest count
of every term and the smallest length measure below it, which bound the score of
all its documents. For each item the tree is searched depth first, best branch
first, and branches that can't reach the documents found so far are skipped. A
task keeps what it found from one tree to the next; Spark merges the tasks' best.

Scores are whole numbers. With ``N`` documents that have terms, ``L`` terms in
them, ``df`` documents with a term, ``tf`` occurrences in a document of ``n``
terms, a term adds ``w * (10**9 * tf // (1000 * tf + 12 * m))`` for each time the
item has it, where ``w`` is the floor of ``1000 * ln((2 * N + 2) / (2 * df + 1))``
and ``m`` is ``75 + 25 * n * N // L``.

Items are searched in blocks of bounded size, each over all documents, and are
never paired with documents one by one. Null texts have no terms; items and
documents without terms match nothing. Equal items count once; items that share
an id but not a text are ranked apart. Every row of the documents is ranked,
repeated ones too, and extra columns are ignored. Of equal scores the smaller
``doc_id`` comes first, null last. Terms are compared by 64-bit hashes.
"""

from __future__ import annotations

import math
from bisect import insort
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugekit.llm.tokens import TERMS, Words, bound_batches, chunks

TOP = 20

# Items are searched together up to about so many bytes of text.
BLOCK_BYTES = 1 << 20
# A tree holds up to so many documents, or so many terms of documents.
TREE_DOCS, TREE_TERMS = 4096, 1 << 20
# Branches of up to so many documents are scored at once.
LEAF_DOCS = 128

# The same ranking as one statement over ``documents`` and ``benchmark``.
RANKED_SEARCH_SQL = r"""
WITH docs AS (SELECT row_number() OVER () AS doc, doc_id, text FROM documents),
items AS (SELECT row_number() OVER () AS item, item_id, text FROM (SELECT DISTINCT item_id, text FROM benchmark)),
doc_terms AS (
    SELECT doc, doc_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS term
    FROM docs),
item_terms AS (
    SELECT item, item_id, term, count(*) AS times FROM (
        SELECT item, item_id, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS term
        FROM items)
    GROUP BY ALL),
counted AS (SELECT doc, doc_id, term, count(*) AS tf FROM doc_terms GROUP BY ALL),
sizes AS (SELECT doc, sum(tf)::BIGINT AS n FROM counted GROUP BY doc),
totals AS (SELECT count(*) AS docs, sum(n)::BIGINT AS terms FROM sizes),
weights AS (
    SELECT term, floor(1000 * ln((2 * any_value(docs) + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS w
    FROM counted, totals GROUP BY term),
scores AS (
    SELECT item, item_id, doc, doc_id,
        sum(times * w * ((1000000000 * tf) // (1000 * tf + 12 * (75 + (25 * n * docs) // terms))))::BIGINT AS score
    FROM item_terms JOIN counted USING (term) JOIN weights USING (term) JOIN sizes USING (doc), totals
    GROUP BY ALL)
SELECT item_id, (row_number() OVER (PARTITION BY item ORDER BY score DESC, doc_id NULLS LAST))::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 20
"""


@dataclass(frozen=True)
class Queries:
    """Items as lists of distinct terms: those of item ``i`` lie from ``first[i]`` to ``first[i + 1]``."""

    ids: list
    vocabulary: np.ndarray
    terms: np.ndarray
    times: np.ndarray
    first: np.ndarray

    @staticmethod
    def of(rows: list[tuple[object, str]]) -> Queries:
        ids, held = [], []
        for row, stop, data, bounds in chunks(pa.array([text for _, text in rows], pa.large_string())):
            words = Words(data, bounds, TERMS, lower=True)
            for item in range(row, stop):
                hashes = words.hashes[words.first[item - row] : words.first[item - row + 1]]
                if len(hashes):
                    ids.append(rows[item][0])
                    held.append(np.unique(hashes, return_counts=True))
        flat = np.concatenate([h for h, _ in held]) if held else np.zeros(0, np.uint64)
        vocabulary, terms = np.unique(flat, return_inverse=True)
        times = np.concatenate([n for _, n in held]) if held else np.zeros(0, np.int64)
        return Queries(ids, vocabulary, terms, times, np.cumsum([0, *(len(h) for h, _ in held)]))


@dataclass(frozen=True)
class Statistics:
    """Of all documents: how many have terms, their number of terms, and how many hold each term of the items."""

    docs: int
    terms: int
    holding: np.ndarray

    def weights(self) -> np.ndarray:
        return np.array([math.floor(1000 * math.log((2 * self.docs + 2) / (2 * df + 1))) for df in self.holding.tolist()], dtype=np.int64)

    def length_measure(self, n: np.ndarray) -> np.ndarray:
        return 75 + 25 * n * self.docs // max(1, self.terms)


def _vectors(data: np.ndarray, bounds: np.ndarray, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, term and count of every term of the vocabulary in every text, and each text's number of terms."""
    words = Words(data, bounds, TERMS, lower=True)
    place = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
    known = vocabulary[place] == words.hashes
    text = np.repeat(np.arange(len(bounds) - 1), words.counts)[known]
    keys, counts = np.unique(text * len(vocabulary) + place[known], return_counts=True)
    return keys // len(vocabulary), keys % len(vocabulary), counts, words.counts


def statistics(docs: DataFrame, queries: Queries) -> Statistics:
    """Counts over every document, added up by Spark."""
    shared, size = docs.sparkSession.sparkContext.broadcast(queries.vocabulary), len(queries.vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(size + 2, dtype=np.int64)
        for batch in batches:
            for _, _, data, bounds in chunks(batch.column("text")):
                _, term, _, n = _vectors(data, bounds, shared.value)
                held[:size] += np.bincount(term, minlength=size)
                held[size:] += (n > 0).sum(), n.sum()
        seen = np.flatnonzero(held)
        yield pa.RecordBatch.from_pydict({"at": seen.astype(np.int32), "n": held[seen]})

    out = np.zeros(size + 2, dtype=np.int64)
    for row in docs.select("text").mapInArrow(count, "at int, n long").groupBy("at").agg(F.sum("n").alias("n")).collect():
        out[row["at"]] = row["n"]
    return Statistics(int(out[size]), int(out[size + 1]), out[:size])


class DocumentTree:
    """Term vectors of some documents as a tree, with the bounds of each branch.

    Documents are numbered in tree order. A branch is a range of them; a leaf is a
    small branch or several neighbouring ones.
    """

    def __init__(self, doc: np.ndarray, term: np.ndarray, tf: np.ndarray, measure: np.ndarray, frequency_rank: np.ndarray, weights: np.ndarray):
        """``doc``, ``term`` and ``tf`` describe the vectors, ``measure`` the documents' lengths."""
        order = np.lexsort((frequency_rank[term], doc))
        doc, term, tf = doc[order], term[order], tf[order]
        first = np.searchsorted(doc, np.arange(len(measure) + 1))
        ranks = frequency_rank[term].astype(">u4")
        paths = [ranks[a:b].tobytes() for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True)]
        self.order = np.array(sorted(range(len(paths)), key=paths.__getitem__), dtype=np.int64)
        self.shared = np.array([0, *(self._shared(paths[a], paths[b]) for a, b in zip(self.order[:-1].tolist(), self.order[1:].tolist(), strict=True))])
        self.weights, self.measure = weights, measure[self.order]
        self._branch()
        number = np.empty_like(self.order)
        number[self.order] = np.arange(len(self.order))
        self._summarise(number[doc], term, tf)

    @staticmethod
    def _shared(one: bytes, other: bytes) -> int:
        """How many first terms two paths share."""
        size = min(len(one), len(other))
        differ = np.frombuffer(one, ">u4", size // 4) != np.frombuffer(other, ">u4", size // 4)
        return int(differ.argmax()) if differ.any() else size // 4

    def _branch(self) -> None:
        """Split ranges where they share fewest terms, until they are leaves; parents come before children."""
        self.start, self.stop, self.children = [0], [len(self.order)], [[]]
        at = 0
        while at < len(self.start):
            start, stop = self.start[at], self.stop[at]
            if stop - start > LEAF_DOCS:
                inner = self.shared[start + 1 : stop]
                ends = [*(np.flatnonzero(inner == inner.min()) + start + 1).tolist(), stop]
                for end, after in zip(ends, [*ends[1:], stop + LEAF_DOCS + 1], strict=True):
                    if after - start > LEAF_DOCS:
                        self.children[at].append(len(self.start))
                        self.start.append(start)
                        self.stop.append(end)
                        self.children.append([])
                        start = end
            at += 1

    def _gain(self, tf: np.ndarray, measure: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return weights * (10**9 * tf // np.maximum(1, 1000 * tf + 12 * measure))

    def _summarise(self, doc: np.ndarray, term: np.ndarray, tf: np.ndarray) -> None:
        """The terms of each leaf side by side, and each branch's highest counts and smallest measure."""
        size, tf = len(self.weights), tf.astype(np.int64)
        leaves = [i for i, below in enumerate(self.children) if not below]
        leaves.sort(key=self.start.__getitem__)
        leaf = np.searchsorted([self.start[i] for i in leaves], doc, side="right") - 1
        key = leaf * size + term
        order = np.argsort(key, kind="stable")
        self.key, self.doc = key[order], doc[order]
        self.gain = self._gain(tf, self.measure[doc], self.weights[term])[order]
        self.leaf = {branch: i for i, branch in enumerate(leaves)}
        self.most = np.zeros((len(self.start), size), dtype=np.int64)
        self.least = np.zeros(len(self.start), dtype=np.int64)
        np.maximum.at(self.most, (np.array(leaves)[leaf], term), tf)
        for branch in range(len(self.start) - 1, -1, -1):
            self.least[branch] = self.measure[self.start[branch] : self.stop[branch]].min()
            if self.children[branch]:
                self.most[branch] = self.most[self.children[branch]].max(axis=0)

    def bounds(self, queries: Queries) -> np.ndarray:
        """For each branch and item, a score that no document below exceeds."""
        out = np.empty((len(self.start), len(queries.ids)), dtype=np.int64)
        for branch, (most, least) in enumerate(zip(self.most, self.least, strict=True)):
            out[branch] = np.add.reduceat(self._gain(most, least, self.weights)[queries.terms] * queries.times, queries.first[:-1])
        return out

    def scores(self, branch: int, terms: np.ndarray, times: np.ndarray) -> np.ndarray:
        """The score of each document of a leaf."""
        keys = self.leaf[branch] * len(self.weights) + terms
        start, stop = np.searchsorted(self.key, keys), np.searchsorted(self.key, keys, side="right")
        held = stop - start
        at = np.arange(held.sum()) + np.repeat(start - np.cumsum(held) + held, held)
        out = np.zeros(self.stop[branch] - self.start[branch], dtype=np.int64)
        np.add.at(out, self.doc[at] - self.start[branch], self.gain[at] * np.repeat(times, held))
        return out


def _search(tree: DocumentTree, ids: list, queries: Queries, best: list[list[tuple]], top: int) -> None:
    """Put the tree's documents among each item's ``best``, which stay sorted and at most ``top``."""
    bounds = tree.bounds(queries)
    for item, found in enumerate(best):
        terms = slice(queries.first[item], queries.first[item + 1])
        limit, open_branches = bounds[:, item], [0]
        while open_branches:
            branch = open_branches.pop()
            needed = -found[-1][0] if len(found) == top else 1
            if limit[branch] < needed:
                continue
            if tree.children[branch]:
                open_branches.extend(sorted(tree.children[branch], key=limit.__getitem__))
                continue
            scores = tree.scores(branch, queries.terms[terms], queries.times[terms])
            for at in np.flatnonzero(scores >= needed).tolist():
                doc_id = ids[tree.order[tree.start[branch] + at]]
                insort(found, (-int(scores[at]), doc_id is None, 0 if doc_id is None else doc_id))
                del found[top:]


def _best_of_block(docs: DataFrame, queries: Queries, top: int) -> DataFrame:
    """``item`` (its number), ``doc_id`` and ``score`` of each task's best documents for each item."""
    counted = statistics(docs, queries)
    shared = docs.sparkSession.sparkContext.broadcast((queries, counted))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, counted = shared.value
        weights, rank = counted.weights(), np.argsort(np.argsort(-counted.holding, kind="stable"))
        best: list[list[tuple]] = [[] for _ in queries.ids]
        held, ids, id_arrow = [], [], None

        def plant() -> None:
            if held:
                doc, term, tf, n = (np.concatenate(part) for part in zip(*held, strict=True))
                _search(DocumentTree(doc, term, tf, counted.length_measure(n), rank, weights), ids, queries, best, top)
                held.clear()
                ids.clear()

        for batch in batches:
            id_arrow = batch.column("doc_id").type
            for row, stop, data, bounds in chunks(batch.column("text")):
                doc, term, tf, n = _vectors(data, bounds, queries.vocabulary)
                held.append((doc + len(ids), term, tf, n))
                ids.extend(batch.column("doc_id").slice(row, stop - row).to_pylist())
                if len(ids) >= TREE_DOCS or sum(len(part[1]) for part in held) >= TREE_TERMS:
                    plant()
        plant()
        if id_arrow is not None:
            flat = [(item, None if none else doc_id, -score) for item, found in enumerate(best) for score, none, doc_id in found]
            columns = list(zip(*flat, strict=True)) or [(), (), ()]
            kinds = {"item": pa.int32(), "doc_id": id_arrow, "score": pa.int64()}
            yield pa.RecordBatch.from_pydict({c: pa.array(v, t) for (c, t), v in zip(kinds.items(), columns, strict=True)})

    return docs.select("doc_id", "text").mapInArrow(search, f"item int, doc_id {id_type}, score long")


def search(docs: DataFrame, items: DataFrame, top: int = TOP, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``item_id``, ``rank`` from 1, ``doc_id`` and ``score`` of the ``top`` documents for each item; fewer if fewer match."""
    spark = docs.sparkSession
    bound_batches(spark)
    asked = items.select("item_id", "text").where("text is not null").distinct().checkpoint()
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, parts = size // block_bytes + 1, []
    id_type = items.schema["item_id"].dataType
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        queries = Queries.of([tuple(row) for row in rows])
        if queries.ids:
            names = spark.createDataFrame(list(enumerate(queries.ids)), f"item int, item_id {id_type.simpleString()}")
            parts.append(_best_of_block(docs, queries, top).join(F.broadcast(names), "item").withColumn("block", F.lit(block)))
    if not parts:
        return docs.sparkSession.createDataFrame([], f"item_id {id_type.simpleString()}, rank int, doc_id {docs.schema['doc_id'].dataType.simpleString()}, score long")
    found = reduce(DataFrame.union, parts)
    order = (F.desc("score"), F.asc_nulls_last("doc_id"))
    # Many tasks send their best, so each item is ranked in slices first.
    for keys in (["block", "item", F.pmod(F.xxhash64("doc_id"), F.lit(64))], ["block", "item"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= top)
    return found.select("item_id", "rank", "doc_id", "score")
