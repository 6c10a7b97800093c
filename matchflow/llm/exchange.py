"""Whole arrays dealt to tasks by key.

Scans that emit many small records per document pack them: each batch becomes
one row per target part, holding arrays in binary columns. Spark shuffles these
rows like any others, and the receiving task works on whole arrays again.
"""

from __future__ import annotations

import gc
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def shuffle_parts(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def dealt_schema(*names: str) -> str:
    return ", ".join(["part int", *(f"`{n}` binary" for n in names)])


def deal(keys: np.ndarray, parts: int, **columns: np.ndarray) -> pa.RecordBatch:
    """One row per part with the entries of ``columns`` whose key falls to it, in their order.

    ``keys`` are 64-bit hashes. Rows of a two-dimensional column are entries.
    """
    part = ((keys >> np.uint64(20)) % np.uint64(parts)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    present, at = np.unique(part[order], return_index=True)
    cut = {name: np.split(column[order], at[1:]) for name, column in columns.items()}
    return pa.RecordBatch.from_arrays(
        [pa.array(present, pa.int32()),
         *(pa.array([piece.tobytes() for piece in pieces[:len(present)]], pa.binary())
           for pieces in cut.values())], ["part", *cut])


def gather(batches: Iterator[pa.RecordBatch], **types: np.dtype) -> dict[str, np.ndarray]:
    """The dealt columns of all rows that this task received, each as one array."""
    found: dict[str, list[np.ndarray]] = {name: [] for name in types}
    for batch in batches:
        for name, kind in types.items():
            found[name] += [np.frombuffer(x.as_buffer(), kind) for x in batch.column(name)]
    return {name: np.concatenate(pieces) if pieces else np.zeros(0, types[name])
            for name, pieces in found.items()}


def by_part(dealt: DataFrame, parts: int) -> DataFrame:
    return dealt.repartition(parts, "part")


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished passes.

    It does so once neither Python nor the JVM holds their plans any more.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()
