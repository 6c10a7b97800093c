"""Show what each text filter removes in every order that the filters can run in.

A document is described by the set of filters it fails. Under a given order it is removed
by the first of them. Orders in lexicographic rank that start alike lie side by side, so
for each set the orders in which one filter removes at one step form a few intervals of
ranks. Counts are added where an interval begins and taken off where it ends; one running
sum over the ranks then gives the totals of all orders. The documents are read once,
however many orders there are.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchflow.llm import textarrays as ta
from matchflow.session import ensure_checkpoint_dir

#: Filters of :func:`text_failures`, one letter and one bit (A is 1) each.
FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 2
SYMBOLS = "#$%&*|"

_MEASURES = ("documents", "good", "toxic")


def _per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of true flags in each row."""
    upto = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=upto[1:])
    return upto[offsets[1:]] - upto[offsets[:-1]]


def _distinct_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words and distinct words of each row."""
    starts, ends, first = ta.word_spans(data, offsets, ta.NOT_SPACE)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    words = ta.span_hashes(data, starts, ends)
    order = np.lexsort((words, rows))
    new = np.ones(len(order), bool)
    new[1:] = (words[order][1:] != words[order][:-1]) | (rows[order][1:] != rows[order][:-1])
    return np.diff(first), np.bincount(rows[order][new], minlength=len(offsets) - 1)


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    symbol = np.isin(np.arange(256), list(SYMBOLS.encode()))
    for batch in ta.slices(batches, "text"):
        data, offsets = ta.flat(batch.column("text"))
        words, distinct = _distinct_words(data, offsets)
        capitals = _per_row((data >= 0x41) & (data <= 0x5A), offsets)
        characters = _per_row((data & 0xC0) != 0x80, offsets)
        fails = [words < MIN_WORDS, 100 * distinct < MIN_DISTINCT_PERCENT * words,
                 100 * capitals > MAX_CAPITALS_PERCENT * characters,
                 _per_row(symbol[data], offsets) > 0]
        texts = [hashlib.sha256(data[a:b]).digest() for a, b in zip(offsets[:-1], offsets[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("source"),
             pa.array(sum(f.astype(np.int32) << i for i, f in enumerate(fails)), pa.int32()),
             pa.array(texts, pa.binary())], ["doc_id", "source", "failed", "digest"])


def text_failures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``failed`` of every document: the bits of the filters it fails.

    ``docs`` has ``doc_id``, ``source`` and ``text``; other columns are ignored. A: fewer than
    200 words. B: fewer than half of them distinct. C: more than 2 % capitals A-Z. D: any of
    ``#$%&*|``. E: the same text as a document with a smaller id, whichever filters that one
    fails. A null text is empty: it fails A, and E after the first. A document without id is
    neither a copy nor an original; rows that share an id aren't copies of each other.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    plain = docs.select("doc_id", F.col("source").cast("string").alias("source"), "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = plain.mapInArrow(_described, f"doc_id {id_type}, source string, failed int, digest binary") \
        .checkpoint()
    originals = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).where("doc_id is not null") \
        .withColumn("original", F.lit(True))
    # Joined on the id as well, so that thousands of copies of one text don't meet in one task.
    copy = F.col("doc_id").isNotNull() & F.col("original").isNull()
    return rows.join(originals, ["digest", "doc_id"], "left").select(
        "doc_id", "source", (F.col("failed") + F.when(copy, 16).otherwise(0)).alias("failed"))


def removal_intervals(n: int) -> list[tuple[int, int, int, int]]:
    """(failed set, step, first rank, rank after the last) of every removal among ``n`` filters.

    In all orders of these ranks the set's documents go at that step: the filters before it
    are not in the set and the one at it is.
    """
    found = []
    for step in range(1, n + 1):
        size = math.factorial(n - step)
        for i, begin in enumerate(permutations(range(n), step)):
            own = 1 << begin[-1]
            later = [1 << f for f in range(n) if f not in begin]
            for chosen in range(1 << len(later)):
                rest = sum(bit for k, bit in enumerate(later) if chosen >> k & 1)
                found.append((own | rest, step, i * size, (i + 1) * size))
    return found


def order_audit(failures: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What every filter removes, per part of the corpus, order of the filters and step.

    ``failures`` has ``part``, ``failed`` (a bit per letter of ``filters``) and the flags
    ``good`` and ``toxic``, which may be null. One row for each part, each order and each
    step, with counts of the part's documents: ``kept`` after the step, ``removed`` at it,
    ``redundant`` (fail this filter but went earlier), ``unique_fails`` (fail no other),
    ``good_lost`` and ``toxic_lost`` (removed here), and ``shapley``, all that the filter
    removes over all orders. The null part counts as the empty one. Repeated rows count
    as documents of their own. No rows give no parts. Orders grow as the factorial of the
    number of filters, so keep these few.
    """
    spark, n = failures.sparkSession, len(filters)
    orders = ["".join(p) for p in permutations(filters)]
    counted = failures.groupBy(F.coalesce("part", F.lit("")).alias("part"), "failed").agg(
        F.count("*").alias("documents"), F.count_if("good").alias("good"),
        F.count_if("toxic").alias("toxic")).checkpoint()
    intervals = spark.createDataFrame(removal_intervals(n), "failed int, step int, start int, stop int")
    removals = counted.join(F.broadcast(intervals), "failed")
    ends = [removals.select("part", "step", F.col(at).alias("rank"),
                            *[(F.col(m) * sign).alias(m) for m in _MEASURES])
            for at, sign in (("start", 1), ("stop", -1))]
    everywhere = counted.select("part").distinct().select(
        "part", F.explode(F.sequence(F.lit(0), F.lit(len(orders) * n - 1))).alias("_at")).select(
        "part", (F.col("_at") % n + 1).alias("step"), F.floor(F.col("_at") / n).cast("int").alias("rank"),
        *[F.lit(0).cast("long").alias(m) for m in _MEASURES])
    changes = ends[0].unionByName(ends[1]).unionByName(everywhere).where(F.col("rank") < len(orders)) \
        .repartition("part").groupBy("part", "step", "rank").agg(*[F.sum(m).alias(m) for m in _MEASURES])
    upto = Window.partitionBy("part", "step").orderBy("rank")
    letter = F.substring("filter_order", F.col("step"), F.lit(1))
    removed = changes.select("part", "step", "rank", *[F.sum(m).over(upto).alias(m) for m in _MEASURES]) \
        .withColumn("filter_order", F.get(F.lit(orders), F.col("rank"))).withColumn("letter", letter)

    def failing(name: str, which: Callable[[int], Column]) -> Column:
        """Documents of the part by the filter of the row, as an array over all filters."""
        return F.array(*[F.sum(F.when(which(1 << i), F.col("documents")).otherwise(0))
                         for i in range(n)]).alias(name)
    failed = F.col("failed")
    parts = counted.groupBy("part").agg(
        F.sum("documents").alias("all"), failing("fails", lambda bit: failed.bitwiseAND(bit) > 0),
        failing("only", lambda bit: failed == bit))
    own = F.instr(F.lit(filters), F.col("letter")) - 1
    gone = F.sum("documents").over(Window.partitionBy("part", "rank").orderBy("step"))
    return removed.join(parts, "part").select(
        "part", "filter_order", "step", (F.col("all") - gone).alias("kept"),
        F.col("documents").alias("removed"), (F.get("fails", own) - F.col("documents")).alias("redundant"),
        F.get("only", own).alias("unique_fails"), F.col("good").alias("good_lost"),
        F.col("toxic").alias("toxic_lost"),
        F.sum("documents").over(Window.partitionBy("part", "letter")).alias("shapley"))


def corpus_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source of the corpus, what five text filters remove in each of their 120 orders."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").groupBy("doc_id").agg(
        F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic"))
    failures = text_failures(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return order_audit(failures.join(labels, "doc_id", "left").withColumnRenamed("source", "part"))
