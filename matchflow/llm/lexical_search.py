"""Rank documents for each query by the terms they share, through a K2-treap.

Each task lays the query terms and a few thousand documents out as a square grid, and
stores the grid as a compressed quadtree: every level lists only cells that hold a
posting, with four bits for the quarters that do, and the highest impact within. A query
is a set of rows of the grid. Its rows descend together, from all documents to single
ones, always into the ranges of documents whose highest possible score is best. Ranges
that cannot reach the query's best scores so far are never opened.

Scores are whole numbers and exact, so the order of results is the same on every run.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchflow.llm import textarrays as ta

TOP = 20
#: Documents of one grid.
GRID_DOCS = 1 << 13
#: Ranges of documents that a query opens at a time.
OPENED = 64
#: Queries that descend together; bounds the ranges held open.
TOGETHER = 50
#: Characters of query text handled in one pass over the documents.
BLOCK_CHARS = 4 << 20


class Queries(NamedTuple):
    """Queries as rows of the grid: for query ``i`` the ``rows`` and ``times`` from ``first[i]`` on."""
    hashes: np.ndarray
    first: np.ndarray
    rows: np.ndarray
    times: np.ndarray


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the terms of all texts, and the index of each text's first one."""
    data, offsets = ta.flat(texts)
    data = ta.LOWER[data]
    starts, ends, first = ta.word_spans(data, offsets, ta.ALPHANUMERIC)
    return ta.span_hashes(data, starts, ends), first


def _runs(order_by: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run of equal values."""
    if not len(order_by):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    starts = np.concatenate([[0], np.flatnonzero(order_by[1:] != order_by[:-1]) + 1])
    return starts, np.diff(np.append(starts, len(order_by)))


def _spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``starts[i], starts[i] + 1, ...``, ``counts[i]`` of them, for all ``i`` in turn."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(int(counts.sum()))


def _postings(hashes: np.ndarray, first: np.ndarray,
              known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, row and number of occurrences of every known term in each text."""
    at = np.minimum(np.searchsorted(known, hashes), max(0, len(known) - 1))
    hit = np.flatnonzero(known[at] == hashes) if len(known) else np.zeros(0, np.int64)
    texts = np.searchsorted(first, hit, side="right") - 1
    both = np.sort(texts * len(known) + at[hit])
    starts, times = _runs(both)
    return both[starts] // max(1, len(known)), both[starts] % max(1, len(known)), times


def _prepared(texts: list[str | None]) -> Queries:
    hashes, first = _terms(pa.array(texts, pa.string()))
    known = np.unique(hashes)
    query, rows, times = _postings(hashes, first, known)
    return Queries(known, np.searchsorted(query, np.arange(len(texts) + 1)), rows, times)


def _counts(known: np.ndarray):
    """Of a task's documents: how many have terms, all their terms, and documents by known term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(known) + 2, np.int64)
        for batch in ta.slices(batches, "text"):
            hashes, first = _terms(batch.column("text"))
            _, rows, _ = _postings(hashes, first, known)
            found[:-2] += np.bincount(rows, minlength=len(known))
            found[-2:] += np.count_nonzero(np.diff(first)), len(hashes)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(found)), pa.int64()), pa.array(found)], ["term", "n"])
    return count


class Treap:
    """A square grid of postings as a quadtree of its filled cells.

    Cells of all levels lie in one sequence, from the root to single postings. ``quarters``
    has a bit for each quarter of a cell that is filled, ``child`` the place of the first
    of these, and ``peak`` the highest impact within the cell.
    """

    def __init__(self, rows: np.ndarray, docs: np.ndarray, impacts: np.ndarray, height: int):
        place = np.zeros(len(rows), np.int64)
        for bit in range(height):
            place |= ((docs >> bit & 1) | (rows >> bit & 1) << 1) << 2 * bit
        order = np.argsort(place)
        place, peak = place[order], impacts[order]
        levels = [(np.zeros(len(place), np.uint8), np.zeros(len(place), np.int64), peak)]
        for _ in range(height):
            starts, _ = _runs(place >> 2)
            bits = np.left_shift(1, place & 3).astype(np.uint8)
            peak = np.maximum.reduceat(peak, starts)
            levels.append((np.bitwise_or.reduceat(bits, starts), starts, peak))
            place = place[starts] >> 2
        levels.reverse()
        ends = np.cumsum([len(peak) for _, _, peak in levels])
        self.height = height
        self.quarters = np.concatenate([q for q, _, _ in levels])
        self.child = np.concatenate([c + end for (_, c, _), end in zip(levels, ends)])
        self.peak = np.concatenate([p for _, _, p in levels])

    def within(self, cells: np.ndarray, quarter: np.ndarray) -> np.ndarray:
        """The place of a quarter of each cell; -1 where nothing is in it."""
        filled = self.quarters[cells]
        before = _BITS[filled & (np.left_shift(1, quarter) - 1)]
        return np.where(filled >> quarter & 1, self.child[cells] + before, -1)


_BITS = np.array([bin(i).count("1") for i in range(16)])


class Ranges(NamedTuple):
    """Open ranges of documents: query, depth, place at that depth, highest possible score, and
    from ``first`` on the ``count`` terms of the query that occur in it, as ``cells`` and ``terms``."""
    query: np.ndarray
    depth: np.ndarray
    place: np.ndarray
    bound: np.ndarray
    first: np.ndarray
    count: np.ndarray
    cells: np.ndarray
    terms: np.ndarray

    def only(self, chosen: np.ndarray) -> Ranges:
        count = self.count[chosen]
        at = _spread(self.first[chosen], count)
        return Ranges(self.query[chosen], self.depth[chosen], self.place[chosen], self.bound[chosen],
                      np.cumsum(count) - count, count, self.cells[at], self.terms[at])

    def joined(self, other: Ranges) -> Ranges:
        both = [np.concatenate(pair) for pair in zip(self, other)]
        both[4][len(self.query):] += len(self.cells)
        return Ranges(*both)


def _halves(tree: Treap, opened: Ranges, rows: np.ndarray, worth: np.ndarray) -> Ranges:
    """Both halves of every range, without those that hold none of the query's terms.

    ``rows`` and ``worth`` (weight times repetitions) are by query term.
    """
    owner = np.repeat(np.arange(len(opened.query)), opened.count)
    low = rows[opened.terms] >> (tree.height - 1 - opened.depth[owner]) & 1
    found = []
    for half in (0, 1):
        cells = tree.within(opened.cells, low * 2 + half)
        here = np.flatnonzero(cells >= 0)
        cells, terms = cells[here], opened.terms[here]
        starts, count = _runs(owner[here])
        of = owner[here][starts]
        bound = np.add.reduceat(worth[terms] * tree.peak[cells], starts)
        found.append(Ranges(opened.query[of], opened.depth[of] + 1, opened.place[of] * 2 + half,
                            bound, starts, count, cells, terms))
    return found[0].joined(found[1])


def _first_of_each(query: np.ndarray, keys: list[np.ndarray], limit: int) -> np.ndarray:
    """Places of the first ``limit`` entries of each query in the order of ``keys``."""
    order = np.lexsort([*reversed(keys), query])
    starts, count = _runs(query[order])
    return order[np.arange(len(order)) - np.repeat(starts, count) < limit]


def best_documents(tree: Treap, queries: Queries, asked: np.ndarray, weights: np.ndarray,
                   floors: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, document and score of the ``top`` documents of each query in ``asked``; ties by document.

    Documents that score less than the query's entry in ``floors`` are left out, and
    ``floors`` rises to the lowest score among ``top`` documents found.
    """
    count = np.diff(queries.first)
    worth = weights[queries.rows] * queries.times
    open_ = Ranges(asked, np.zeros(len(asked), np.int64), np.zeros(len(asked), np.int64),
                   np.full(len(asked), np.iinfo(np.int64).max), queries.first[asked], count[asked],
                   np.zeros(len(queries.rows), np.int64), np.arange(len(queries.rows)))
    found = [np.zeros(0, np.int64)] * 3
    while len(open_.query):
        chosen = _first_of_each(open_.query, [-open_.bound], OPENED)
        rest = np.ones(len(open_.query), bool)
        rest[chosen] = False
        halves = _halves(tree, open_.only(chosen), queries.rows, worth)
        single = halves.depth == tree.height
        if single.any():
            found = [np.concatenate(pair) for pair in zip(
                found, (halves.query[single], halves.place[single], halves.bound[single]))]
            best = _first_of_each(found[0], [-found[2], found[1]], top)
            found = [f[best] for f in found]
            starts, n = _runs(found[0])
            full = n == top
            last = (starts + n - 1)[full]
            floors[found[0][last]] = np.maximum(floors[found[0][last]], found[2][last])
        open_ = open_.only(np.flatnonzero(rest & (open_.bound >= floors[open_.query]))).joined(
            halves.only(np.flatnonzero(~single & (halves.bound >= floors[halves.query]))))
    return tuple(f[found[2] >= floors[found[0]]] for f in found)


def _grids(batches: Iterator[pa.RecordBatch], known: np.ndarray) -> Iterator[tuple]:
    """Ids, lengths and postings (document, row, occurrences) of ``GRID_DOCS`` documents at a time."""
    held, size = [], 0
    for batch in ta.slices(batches, "text"):
        for start in range(0, batch.num_rows, GRID_DOCS):
            part = batch.slice(start, GRID_DOCS)
            if size + part.num_rows > GRID_DOCS:
                yield tuple(map(np.concatenate, zip(*held)))
                held, size = [], 0
            hashes, first = _terms(part.column("text"))
            docs, rows, times = _postings(hashes, first, known)
            ids = part.column("doc_id").to_numpy(zero_copy_only=False)
            held.append((ids, np.diff(first), docs + size, rows, times))
            size += part.num_rows
    if held:
        yield tuple(map(np.concatenate, zip(*held)))


def _search(queries: Queries, weights: np.ndarray, n_docs: int, n_terms: int, top: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        floors = np.ones(len(queries.first) - 1, np.int64)
        asked = np.flatnonzero(np.diff(queries.first))
        for ids, lengths, docs, rows, times in _grids(batches, queries.hashes):
            if not len(docs):
                continue
            by_id = np.argsort(ids, kind="stable")
            rank = np.argsort(by_id)
            share = 75 + 25 * lengths[docs] * n_docs // n_terms
            impacts = 1_000_000_000 * times // (1000 * times + 12 * share)
            height = max(1, math.ceil(math.log2(max(len(ids), len(queries.hashes)))))
            tree = Treap(rows, rank[docs], impacts, height)
            for start in range(0, len(asked), TOGETHER):
                query, doc, score = best_documents(tree, queries, asked[start:start + TOGETHER],
                                                   weights, floors, top)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query, pa.int64()), pa.array(ids[by_id][doc], pa.int64()),
                     pa.array(score, pa.int64())], ["query", "doc_id", "score"])
    return search


def _blocks(queries: DataFrame, limit: int) -> Iterator[list[tuple[str, str | None]]]:
    """Queries in blocks of at most ``limit`` characters, one query at least."""
    block, size = [], 0
    for row in queries.toLocalIterator():
        if block and size + len(row[1] or "") > limit:
            yield block
            block, size = [], 0
        block.append(tuple(row))
        size += len(row[1] or "")
    if block:
        yield block


def best_matches(docs: DataFrame, queries: DataFrame, top: int = TOP,
                 block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The ``top`` documents of every query: ``item_id``, ``rank`` from 1, ``doc_id``, ``score``.

    ``docs`` has ``doc_id`` (long) and ``text``, ``queries`` has ``item_id`` and ``text``; other
    columns are ignored. Terms are runs of ASCII letters, digits and characters from U+0080,
    with A-Z in lower case. A term weighs more the fewer documents hold it; repeats add less
    and less, and count less in long documents. Queries are sent to the tasks in blocks of
    bounded size, each of which costs two passes over the documents.

    A query gets no row without terms, or where no document scores above 0. Null texts have
    no terms. Documents without id are left out of the results, but count in the statistics.
    A repeated document takes a rank for each of its rows; repeated queries are asked once, and
    one id with several texts is several queries.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text")
    id_type = queries.schema["item_id"].dataType.simpleString()
    schema = f"item_id {id_type}, rank int, doc_id long, score long"
    result = spark.createDataFrame([], schema)
    for block in _blocks(queries.select("item_id", "text").distinct(), block_chars):
        prepared = _prepared([text for _, text in block])
        totals = dict(texts.select("text").mapInArrow(_counts(prepared.hashes), "term long, n long")
                      .groupBy("term").agg(F.sum("n")).collect())
        holding = [totals.get(i, 0) for i in range(len(prepared.hashes) + 2)]
        n_docs, n_terms = holding[-2:]
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                            for df in holding[:-2]], np.int64)
        found = texts.where("doc_id is not null").mapInArrow(
            _search(prepared, weights, n_docs, n_terms, top), "query long, doc_id long, score long")
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        names = spark.createDataFrame([(i, name) for i, (name, _) in enumerate(block)],
                                      f"query long, item_id {id_type}")
        result = result.unionByName(ranked.join(F.broadcast(names), "query")
                                    .select("item_id", "rank", "doc_id", "score"))
    return result


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of the corpus that match each benchmark item best."""
    return best_matches(spark.read.parquet(f"{data_dir}/documents.parquet"),
                        spark.read.parquet(f"{data_dir}/benchmark.parquet"))
