"""Remove byte strings that an earlier document holds too, by a suffix order of many texts.

The pieces of text that may repeat are sorted by all their suffixes at once, by
prefix doubling: suffixes ordered by their first 8 bytes are ordered by 16 through
the ranks of the suffixes 8 bytes further on, and so forth up to the window's
length. Suffixes of equal rank then begin with the same window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.llm import textarrays as ta
from matchflow.llm.shared_passages import Pieces, cut_out, keyed, repeated_ranges

WINDOW_BYTES = 50
SEED_BYTES = 20


def suffix_ranks(strings: np.ndarray, length: int) -> np.ndarray:
    """Rank of the suffix at each byte of each string; equal where the first ``length`` bytes agree.

    ``strings`` has a row of bytes for each string. Suffixes that are shorter than ``length``
    are left out, so a row of the result is shorter too.
    """
    size = min(8, length)
    places = strings.shape[1] - size + 1
    rank = np.zeros((len(strings), places), np.uint64)
    for k in range(size):
        rank <<= np.uint64(8)
        rank |= strings[:, k:k + places]
    rank = _dense(rank)
    while size < length:
        # Two ranks side by side order the suffixes by the bytes that both of them cover.
        ahead = min(size, length - size)
        rank = _dense(rank[:, :-ahead] << np.uint64(32) | rank[:, ahead:])
        size += ahead
    return rank


def _dense(values: np.ndarray) -> np.ndarray:
    """The values numbered from 0 in their order."""
    flat = values.ravel()
    order = np.argsort(flat)
    ordered = flat[order]
    rank = np.empty(len(flat), np.uint64)
    rank[order] = np.cumsum(np.concatenate([[False], ordered[1:] != ordered[:-1]]), dtype=np.uint64)
    return rank.reshape(values.shape)


def repeated_windows(pieces: Pieces, window: int) -> np.ndarray:
    """Per piece and window, whether a document with a smaller id has the window too."""
    width = pieces.symbols.shape[1]
    rows = np.ascontiguousarray(np.hstack([pieces.symbols, pieces.windows[:, None]]))
    _, one, of = np.unique(rows.view(f"V{width + 1}").ravel(), return_index=True, return_inverse=True)
    owner = np.full(len(one), np.iinfo(np.int64).max)
    np.minimum.at(owner, of, pieces.doc)
    rank = suffix_ranks(pieces.symbols[one], window).astype(np.int64)
    real = np.arange(rank.shape[1]) < pieces.windows[one][:, None]
    first = np.full(int(rank.max()) + 1, np.iinfo(np.int64).max)
    np.minimum.at(first, rank[real], np.repeat(owner, pieces.windows[one]))
    return (first[rank][of] < pieces.doc[:, None]) & real[of]


def without_repeats(docs: DataFrame, window: int = WINDOW_BYTES, seed: int = SEED_BYTES) -> DataFrame:
    """``docs`` with the bytes of each text that no earlier document holds in a longer string.

    A byte goes when a string of ``window`` bytes over it also starts in a
    document with a smaller ``doc_id``, judged on the texts as given. Added
    columns, which replace input columns of the same name: ``kept``, the
    remaining bytes (binary, since a cut may fall inside a character);
    ``n_bytes``; ``n_removed``; ``n_spans``, the ranges removed.

    Null and empty texts have no bytes. Rows without ``doc_id`` come after all
    others; rows with the same ``doc_id`` never remove each other's text.
    """
    plain = keyed(docs.select(*[f"`{c}`" for c in docs.columns
                                if c not in ("kept", "n_bytes", "n_removed", "n_spans")]))

    def cut(batch: pa.RecordBatch, ranges: list[np.ndarray]) -> pa.RecordBatch:
        data, offsets = ta.flat(batch.column("text"))
        raw = data.tobytes()
        kept = []
        for at, stop, gone in zip(offsets[:-1].tolist(), offsets[1:].tolist(), ranges):
            edges = [at, *(gone.ravel() + at).tolist(), stop]
            kept.append(b"".join([raw[a:b] for a, b in zip(edges[::2], edges[1::2])]))
        sizes = np.diff(offsets)
        return ta.with_columns(
            batch, kept=pa.array(kept, pa.binary()), n_bytes=pa.array(sizes, pa.int64()),
            n_removed=pa.array(sizes - np.array([len(k) for k in kept], np.int64), pa.int64()),
            n_spans=pa.array([len(r) for r in ranges], pa.int64()))

    shape = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in plain.schema.fields
                       if f.name not in ("_doc", "_row")]
                      + ["kept binary, n_bytes long, n_removed long, n_spans long"])
    ranges = repeated_ranges(plain.select("_doc", "_row", "text"), ta.flat, window, seed, np.uint8,
                             repeated_windows)
    return cut_out(plain, ranges, shape, cut)


def corpus_substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every corpus document without strings of 50 bytes seen in earlier ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return without_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans",
                                        F.sha2("kept", 256).alias("kept_sha256"))
