"""Find passages of a document that also begin in an earlier one, over any number of documents.

Both substring operators ask the same of every window of fixed length (bytes or
words): does it also start in a document with a smaller id? Windows meet by
their rarest-looking seed, the smallest hash among the short spans inside them.
Neighbouring windows mostly share that seed and travel as one piece, so the
shuffle carries a few bytes per symbol and not a window per symbol. Equal windows
have equal seeds and always meet.

The corpus is handled in ``PASSES`` passes, each over the pieces whose seed hash
falls to it. That divides the disk needed for the shuffle and changes nothing
else. What is found comes back as ranges and is cut out of the texts at the end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.llm import exchange
from matchflow.llm import textarrays as ta
from matchflow.session import ensure_checkpoint_dir

PASSES = 4
#: Pieces compared at once, besides the rest of the last seed's.
BLOCK_PIECES = 4_000
_LAST = np.iinfo(np.int64).max


@dataclass
class Pieces:
    """Runs of windows that share a seed; ``symbols`` has a padded row for each piece."""

    key: np.ndarray
    doc: np.ndarray
    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    symbols: np.ndarray

    def __getitem__(self, chosen: np.ndarray | slice) -> Pieces:
        return Pieces(*(getattr(self, f)[chosen] for f in self.__dataclass_fields__))


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    step = 1
    while step * 2 <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    rest = width - step
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def pieces_of(symbols: np.ndarray, first: np.ndarray, window: int, seed: int) -> tuple[np.ndarray, ...]:
    """Seed hash, first window and number of windows of each piece, in order.

    ``first`` holds where each row begins in ``symbols``, and the end.
    """
    at = ta.windows(first, window)
    if not len(at):
        return np.zeros(0, np.uint64), at, at
    hashes = ta.rolling_hashes(symbols, seed)
    bits = np.uint64(int(len(symbols)).bit_length())
    # The place in the low bits settles ties in favour of the leftmost seed.
    placed = hashes >> bits
    placed <<= bits
    placed |= np.arange(len(hashes), dtype=np.uint64)
    least = _sliding_min(placed, window - seed + 1)
    least = least[at]
    new = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    place = (least[new] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    return hashes[place], at[new], np.diff(np.append(new, len(at)))


def _by_blocks(pieces: Pieces, window: int, repeated: Callable[[Pieces, int], np.ndarray]) -> np.ndarray:
    """``repeated`` for all pieces, which are sorted by seed, a few seeds at a time.

    Pieces of different seeds share no window, so the work needs memory for one block only.
    """
    groups = np.flatnonzero(np.concatenate([[True], pieces.key[1:] != pieces.key[:-1]]))
    cuts = groups[np.diff(groups // BLOCK_PIECES, prepend=-1) > 0].tolist()
    return np.concatenate([repeated(pieces[slice(a, b)], window)
                           for a, b in zip(cuts, [*cuts[1:], len(pieces.key)])])


def repeated_ranges(docs: DataFrame, symbols: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
                    window: int, seed: int, kind: type,
                    repeated: Callable[[Pieces, int], np.ndarray], passes: int = PASSES) -> DataFrame:
    """Ranges of symbols covered by windows that also start in an earlier document.

    ``docs`` has ``_doc``, ``_row`` and ``text``. ``symbols`` turns texts into
    one array with row offsets. ``repeated`` gets pieces grouped by seed, each
    seed in at least two documents, and tells for every piece and window whether
    an earlier document has that window too.
    """
    spark = docs.sparkSession
    parts = exchange.shuffle_parts(spark)
    widest = 2 * window - seed
    types = {"key": np.uint64, "doc": np.int64, "row": np.int64, "start": np.int32,
             "windows": np.uint8, "symbols": kind}

    def emit(turn: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in ta.slices(batches, "text"):
                flat, first = symbols(batch.column("text"))
                key, at, count = pieces_of(flat, first, window, seed)
                own = key % np.uint64(passes) == turn
                key, at, count = key[own], at[own], count[own]
                if not len(key):
                    continue
                row = np.searchsorted(first, at, side="right") - 1
                reach = np.arange(widest)
                text = flat[np.minimum(at[:, None] + reach, len(flat) - 1)]
                text[reach >= (count + window - 1)[:, None]] = 0
                ids = {n: batch.column(f"_{n}").to_numpy()[row] for n in ("doc", "row")}
                yield exchange.deal(key, parts, key=key, **ids, start=(at - first[row]).astype(np.int32),
                                    windows=count.astype(np.uint8), symbols=text)
        return run

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = exchange.gather(batches, **types)
        got["symbols"] = got["symbols"].reshape(-1, widest)
        pieces = Pieces(**got)
        if not len(pieces.key):
            return
        pieces = pieces[np.argsort(pieces.key, kind="stable")]
        groups = np.flatnonzero(np.concatenate([[True], pieces.key[1:] != pieces.key[:-1]]))
        sizes = np.diff(np.append(groups, len(pieces.key)))
        several = np.minimum.reduceat(pieces.doc, groups) < np.maximum.reduceat(pieces.doc, groups)
        pieces = pieces[np.repeat(several, sizes)]
        if not len(pieces.key):
            return
        hit = np.pad(_by_blocks(pieces, window, repeated), ((0, 0), (1, 1))).astype(np.int8)
        change = np.diff(hit, axis=1)
        (piece, begin), (_, end) = np.nonzero(change == 1), np.nonzero(change == -1)
        start = pieces.start[piece]
        row = pieces.row[piece]
        yield exchange.deal(row.view(np.uint64), parts, row=row, start=(start + begin).astype(np.int32),
                            end=(start + end + window - 1).astype(np.int32))

    ensure_checkpoint_dir(spark)
    found = []
    for turn in range(passes):
        dealt = docs.mapInArrow(emit(turn), exchange.dealt_schema(*types))
        found.append(exchange.by_part(dealt, parts).mapInArrow(
            find, exchange.dealt_schema("row", "start", "end")).checkpoint())
        del dealt
        exchange.release_shuffles(spark)
    return reduce(DataFrame.union, found)


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_doc``, the order of documents, and ``_row``, equal for equal rows only."""
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST))
    return docs.withColumns({"_doc": doc, "_row": F.xxhash64(doc, "text")})


def cut_out(docs: DataFrame, ranges: DataFrame, schema: str,
            cut: Callable[[pa.RecordBatch, list[np.ndarray]], pa.RecordBatch]) -> DataFrame:
    """Bring each document together with its ranges and let ``cut`` finish it.

    ``cut`` gets a batch and, for each row, an array of ranges, merged, apart
    and in order.
    """
    parts = exchange.shuffle_parts(docs.sparkSession)
    part = F.pmod(F.shiftrightunsigned("_row", 20), F.lit(parts)).cast("int")

    def finish(texts: pa.Table, found: pa.Table) -> pa.Table:
        got = exchange.gather(iter(found.to_batches()), row=np.int64, start=np.int32, end=np.int32)
        order = np.lexsort((got["start"], got["row"]))
        row, start, end = (got[n][order] for n in ("row", "start", "end"))
        done = []
        for batch in ta.slices(iter(texts.to_batches()), "text"):
            own = batch.column("_row").to_numpy()
            bounds = zip(np.searchsorted(row, own), np.searchsorted(row, own, side="right"))
            done.append(cut(batch.drop_columns(["_doc", "_row", "_part"]),
                            [_merged(start[a:b], end[a:b]) for a, b in bounds]))
        return pa.Table.from_batches(done) if done else pa.table(
            {n: [] for n in cut(pa.RecordBatch.from_arrays(
                [pa.array([], f.type) for f in texts.schema], texts.schema.names), []).schema.names})

    return docs.withColumn("_part", part).groupBy("_part").cogroup(
        ranges.withColumnRenamed("part", "_part").groupBy("_part")).applyInArrow(finish, schema)


def _merged(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Sorted ranges with those that touch or overlap made one."""
    if not len(start):
        return np.zeros((0, 2), np.int64)
    reach = np.maximum.accumulate(end)
    new = np.concatenate([[True], start[1:] > reach[:-1]])
    last = np.append(np.flatnonzero(new)[1:] - 1, len(start) - 1)
    return np.stack([start[new], reach[last]], axis=1).astype(np.int64)
