"""Remove word sequences that an earlier document holds too, by parsing against references.

Relative Lempel-Ziv parsing writes a text as factors copied from a reference.
The reference here is the corpus itself, dealt to blocks by the seeds of its word
windows; every piece of text is parsed against each block that can hold a copy
of it. A factor starts at the earliest document with the next window and runs on
as long as that source does. Where it ends, the window across the boundary is
looked up anew, so a copy that continues in another source is not lost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.llm import textarrays as ta
from matchflow.llm.shared_passages import Pieces, cut_out, keyed, repeated_ranges

WINDOW_WORDS = 13
SEED_WORDS = 4


def _word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = ta.flat(column)
    starts, ends, first = ta.word_spans(data, offsets, ta.NOT_SPACE)
    return ta.span_hashes(data, starts, ends), first


def copied_windows(pieces: Pieces, window: int) -> np.ndarray:
    """Per piece and window, whether a factor copied from an earlier document covers it."""
    count, width = pieces.symbols.shape
    places = width - window + 1
    at = (np.arange(count) * width)[:, None] + np.arange(places)
    hashes = ta.span_hashes(pieces.symbols.ravel(), at.ravel(), at.ravel() + window)
    hashes = ta.mixed(hashes ^ np.repeat(pieces.key, places)).reshape(count, places)
    real = np.arange(places) < pieces.windows[:, None]
    # The index: every window of the block, and of equal ones the one in the earliest document.
    piece, column = np.nonzero(real)
    order = np.lexsort((pieces.doc[piece], hashes[piece, column]))
    piece, column = piece[order], column[order]
    known = hashes[piece, column]
    first = np.flatnonzero(np.concatenate([[True], known[1:] != known[:-1]]))
    known, from_piece, from_column = known[first], piece[first], column[first]

    copied = np.zeros((count, places), bool)
    source, offset = np.full(count, -1), np.zeros(count, np.int64)
    for place in range(places):
        offset += 1
        runs_on = (source >= 0) & (offset < places)
        runs_on[runs_on] = real[source[runs_on], offset[runs_on]] & (
            hashes[source[runs_on], offset[runs_on]] == hashes[runs_on, place])
        ended = np.flatnonzero(~runs_on & real[:, place])
        found = np.searchsorted(known, hashes[ended, place])
        source[~runs_on] = -1
        earlier = pieces.doc[from_piece[found]] < pieces.doc[ended]
        source[ended[earlier]] = from_piece[found[earlier]]
        offset[ended] = from_column[found]
        copied[:, place] = (source >= 0) & real[:, place]
    return copied


def without_copies(docs: DataFrame, window: int = WINDOW_WORDS, seed: int = SEED_WORDS) -> DataFrame:
    """``docs`` with ``text`` cut down to the words that no earlier document holds in sequence.

    A word (split at ASCII white space) goes when ``window`` consecutive words
    over it also start in a document with a smaller ``doc_id``, judged on the
    texts as given; the white space behind it goes too. Added columns, which
    replace input columns of the same name: ``n_words`` and ``n_removed``.

    Null texts stay null with 0 words. Rows without ``doc_id`` come after all
    others; rows with the same ``doc_id`` never remove each other's text.
    """
    plain = keyed(docs.select(*[f"`{c}`" for c in docs.columns if c not in ("n_words", "n_removed")]))

    def cut(batch: pa.RecordBatch, ranges: list[np.ndarray]) -> pa.RecordBatch:
        column = batch.column("text")
        data, offsets = ta.flat(column)
        starts, _, first = ta.word_spans(data, offsets, ta.NOT_SPACE)
        raw = data.tobytes()
        kept, removed = [], []
        for row, gone in enumerate(ranges):
            word = np.append(starts[first[row]:first[row + 1]], offsets[row + 1])
            edges = [int(offsets[row]), *word[gone.ravel()].tolist(), int(offsets[row + 1])]
            kept.append(b"".join([raw[a:b] for a, b in zip(edges[::2], edges[1::2])]).decode("utf-8")
                        if column[row].is_valid else None)
            removed.append(int((gone[:, 1] - gone[:, 0]).sum()))
        return ta.with_columns(batch, text=pa.array(kept, column.type),
                               n_words=pa.array(np.diff(first), pa.int64()),
                               n_removed=pa.array(removed, pa.int64()))

    shape = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in plain.schema.fields
                       if f.name not in ("_doc", "_row")] + ["n_words long, n_removed long"])
    ranges = repeated_ranges(plain.select("_doc", "_row", "text"), _word_hashes, window, seed,
                             np.uint64, copied_windows)
    return cut_out(plain, ranges, shape, cut)


def corpus_passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that stay of every corpus document without 13-word sequences seen in earlier ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    words = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    return without_copies(docs).select("doc_id", "n_words", "n_removed",
                                       F.sha2(F.array_join(words, " "), 256).alias("kept_sha256"))
