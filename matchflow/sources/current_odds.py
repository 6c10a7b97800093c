"""The persistent current-odds table: latest captured odds per bookmaker,
game and offer title, merged batch by batch.

The table is split into parts by a hash of its key. A merge reads and rewrites only the
parts that its batch has new snapshots for; the others keep their files. Under the folder:

* ``parts/v=<n>/part=<p>``: the rows of a part as merge ``n`` left them.
* ``ids/v=<n>/part=<p>``: the snapshots that merge ``n`` added to it, so a snapshot
  delivered twice (in one batch or across batches) is counted once.
* ``index/v=<n>``: the merge that wrote each part last. It is written at the end and
  makes the merge count, so one that stopped half way is simply redone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.operators.odds import CURRENT_COLUMNS, CURRENT_KEYS, latest_per_title, merge_current
from matchflow.sources import sinks

# Parts of a table, fixed when it is first written.
PARTS = 32
IDS = "snapshot_id long, v int, part int"


def _part():
    return F.pmod(F.xxhash64(*CURRENT_KEYS), F.lit(PARTS)).cast("int")


def _index(spark: SparkSession, root: str) -> dict[int, int]:
    """The merge that wrote each part last."""
    found = sinks.read_latest(spark, root + "/index")
    return {} if found is None else {r["part"]: r["v"] for r in found.collect()}


def _read_parts(spark: SparkSession, root: str, written: dict[int, int]) -> DataFrame | None:
    folders = [f"{root}/parts/v={v}/part={p}" for p, v in sorted(written.items())]
    return spark.read.parquet(*folders) if folders else None


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    """The table as the last finished merge left it; None before the first row."""
    return _read_parts(spark, root, _index(spark, root))


def merge_batch(spark: SparkSession, root: str, batch: DataFrame) -> DataFrame:
    """Merge one batch of snapshots into the table at ``root`` and return it."""
    latest = max(sinks.versions(spark, root + "/index"), default=-1)
    target, written = latest + 1, _index(spark, root)
    fresh = batch.dropDuplicates(["snapshot_id"]).withColumn("part", _part())
    if latest >= 0:
        given = {r["part"] for r in fresh.select("part").distinct().collect()}
        known = spark.read.schema(IDS).parquet(root + "/ids").where(
            (F.col("v") <= latest) & F.col("part").isin(*given))
        fresh = fresh.join(known.select("part", "snapshot_id"), ["part", "snapshot_id"], "left_anti")
    fresh.select("snapshot_id", "part").repartition("part").write.mode("overwrite").partitionBy("part") \
        .parquet(f"{root}/ids/v={target}")
    added = spark.read.schema("snapshot_id long, part int").parquet(f"{root}/ids/v={target}")
    touched = {r["part"]: target for r in added.select("part").distinct().collect()}
    current = _read_parts(spark, root, {p: v for p, v in written.items() if p in touched})
    merged = merge_current(current, latest_per_title(fresh)).select(*CURRENT_COLUMNS)
    if not touched:
        return merged if not written else _read_parts(spark, root, written)
    merged.withColumn("part", _part()).repartition("part").write.mode("overwrite").partitionBy("part") \
        .parquet(f"{root}/parts/v={target}")
    index = spark.createDataFrame(sorted((written | touched).items()), "part int, v int")
    sinks.write_version(index.coalesce(1), root + "/index", target)
    return read_current(spark, root)
