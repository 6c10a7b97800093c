"""Quality scores by similarity-weighted votes of labelled neighbours.

Texts are described by their words, weighted by how few texts use them, and by how
their characters are put together (letter case, digits, symbols, white space,
repeated words). A truncated singular value decomposition of a
bounded labelled sample gives the latent space. Every task holds the sample's
vectors and compares each document with all of them, one block at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.llm import textarrays as ta

#: Labelled documents that the model is fitted on and that vote; bounds what tasks hold.
MAX_LABELLED = 4000
DIMENSIONS = 48
NEIGHBOURS = 25
SHAPES = 1 << 10
#: Columns that words are hashed to.
WORDS = 1 << 12
LENGTHS = 24
BLOCK = 512

_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[[*range(0x61, 0x7B), *range(0x80, 0x100)]] = ord("a")
_SHAPE[0x41:0x5B] = ord("A")
_SHAPE[0x30:0x3A] = ord("0")
_SHAPE[[0x09, 0x0B, 0x0C, 0x0D]] = ord(" ")


def features(column: pa.Array) -> np.ndarray:
    """One row per text: frequencies of words, 4-character shapes and repeated words, and its length.

    Frequencies enter by their square root, so a text that is junk in part keeps
    a clear mark of it. An empty text has its length only.
    """
    data, offsets = ta.flat(column)
    rows = len(offsets) - 1
    counts = np.zeros((rows, SHAPES + 2), np.float32)
    at = ta.windows(offsets, 4)
    row = np.searchsorted(offsets, at, side="right") - 1
    # Four consecutive shapes as one number, spread over the buckets.
    shape = _SHAPE[data].astype(np.uint64)
    key = shape[at] | shape[at + 1] << np.uint64(8) | shape[at + 2] << np.uint64(16) \
        | shape[at + 3] << np.uint64(24) if len(at) else np.zeros(0, np.uint64)
    bucket = (ta.mixed(key) % np.uint64(SHAPES)).astype(np.int64)
    counts[:, :SHAPES] = np.bincount(row * SHAPES + bucket, minlength=rows * SHAPES) \
        .reshape(rows, SHAPES)
    counts /= np.maximum(np.diff(offsets), 1)[:, None]
    starts, ends, first = ta.word_spans(data, offsets, ta.NOT_SPACE)
    words = ta.span_hashes(data, starts, ends)
    pairs = ta.windows(first, 2)
    same = pairs[words[pairs] == words[pairs + 1]] if len(pairs) else pairs
    repeated = np.bincount(np.searchsorted(first, same, side="right") - 1, minlength=rows)
    counts[:, SHAPES] = repeated / np.maximum(np.diff(first), 1)
    length = np.zeros((rows, LENGTHS), np.float32)
    length[np.arange(rows), np.minimum(np.log2(np.diff(first) + 1).astype(int), LENGTHS - 1)] = 0.01
    said = np.repeat(np.arange(rows), np.diff(first)) * WORDS + (words % np.uint64(WORDS)).astype(np.int64)
    used = np.bincount(said, minlength=rows * WORDS).reshape(rows, WORDS).astype(np.float32)
    used /= np.maximum(np.diff(first), 1)[:, None]
    return np.sqrt(np.hstack([used, counts, length]))


def _main_axes(rows: np.ndarray, dimensions: int) -> np.ndarray:
    """The first right singular vectors of ``rows`` as columns, by iteration on a seeded subspace."""
    width = min(2 * dimensions, *rows.shape)
    axes = np.random.default_rng(0).standard_normal((rows.shape[1], width)).astype(np.float32)
    for _ in range(8):
        axes, _ = np.linalg.qr(rows.T @ (rows @ axes))
    _, _, turned = np.linalg.svd(rows @ axes, full_matrices=False)
    return (axes @ turned.T)[:, :dimensions]


class Neighbours:
    """Unit vectors of the labelled sample in the latent space, with their labels."""

    def __init__(self, sample: np.ndarray, labels: np.ndarray, dimensions: int, nearest: int):
        rarity = np.log((len(sample) + 1) / ((sample[:, :WORDS] > 0).sum(axis=0) + 1)) + 1
        self.weight = np.ones(sample.shape[1], np.float32)
        self.weight[:WORDS] = rarity / (np.log(len(sample) + 1) + 1)
        self.centre = (sample * self.weight).mean(axis=0)
        self.axes = _main_axes(sample * self.weight - self.centre, dimensions)
        self.vectors = self._project(sample)
        self.labels, self.nearest = labels.astype(np.float32), min(nearest, len(labels))

    def _project(self, rows: np.ndarray) -> np.ndarray:
        latent = (rows * self.weight - self.centre) @ self.axes
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Mean label of the nearest neighbours, weighted by cosine similarity."""
        found = []
        for block in np.split(self._project(rows), range(BLOCK, len(rows), BLOCK)):
            cosines = block @ self.vectors.T
            near = np.argpartition(-cosines, self.nearest - 1, axis=1)[:, :self.nearest]
            weight = np.maximum(np.take_along_axis(cosines, near, axis=1), 1e-6) ** 4
            found.append((weight * self.labels[near]).sum(axis=1) / weight.sum(axis=1))
        return np.concatenate(found).astype(float)


def fit(labelled: DataFrame, dimensions: int = DIMENSIONS, nearest: int = NEIGHBOURS) -> Neighbours:
    """The model of a bounded table of ``text`` and ``label`` (0 or 1)."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.slices(batches, "text"):
            rows = features(batch.column("text")).astype(np.float16)
            yield pa.RecordBatch.from_arrays(
                [pa.array([r.tobytes() for r in rows], pa.binary()), batch.column("label")],
                ["features", "label"])

    rows = labelled.select("text", F.col("label").cast("double")) \
        .mapInArrow(describe, "features binary, label double").collect()
    if not rows:
        raise ValueError("no labelled document to learn from")
    sample = np.array([np.frombuffer(r["features"], np.float16) for r in rows], np.float32)
    return Neighbours(sample, np.array([r["label"] for r in rows]), dimensions, nearest)


def scored(docs: DataFrame, model: Neighbours, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, from 0 to 1: the likelier the text has label 1, the higher.

    The column replaces an input column of that name. Null texts score as empty
    ones, by the labelled texts nearest in length; repeated rows score alike.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.slices(batches, text):
            blocks = [model.scores(features(batch.column(text).slice(start, BLOCK)))
                      for start in range(0, len(batch), BLOCK)]
            yield ta.with_columns(batch, score=pa.array(np.concatenate(blocks or [np.zeros(0)])))

    shaped = docs.withColumn("score", F.lit(0.0))
    return shaped.mapInArrow(score, shaped.schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: a third of all, by its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def quality_scores(spark: SparkSession, data_dir: str, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """Quality score of every document, learned from labelled documents that are not held out.

    At most ``max_labelled`` labels are used, chosen by a hash of their id.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet") \
        .where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out()) \
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_labelled)
    sample = docs.join(F.broadcast(labels.select("doc_id", F.col("quality").alias("label"))), "doc_id")
    result = scored(docs, fit(sample))
    return result.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
