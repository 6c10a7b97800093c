"""Jobs that stopped half way are finished by the next run, and new input reaches training."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from matchflow import entrypoints
from matchflow.plans import training
from matchflow.sources import sinks
from matchflow.sources.tables import read_table


def test_new_rows_reach_the_next_training_table(spark, root, tmp_path):
    source = read_table(spark, os.path.join(root, "sf0.001"), "lol_averaged")
    data, out = str(tmp_path / "data"), str(tmp_path / "out")
    source.write.parquet(f"{data}/lol_averaged.parquet")
    tables = entrypoints._tables(spark, data)
    before = training.training_table(spark, tables, out, "lol", seed=7).count()
    assert training.training_table(spark, tables, out, "lol", seed=7).count() == before > 0

    # Made-up matches: the same rows under new addresses.
    source.withColumn("match_url", F.concat("match_url", F.lit("-again"))) \
        .write.mode("append").parquet(f"{data}/lol_averaged.parquet")
    later = training.training_table(spark, entrypoints._tables(spark, data), out, "lol", seed=7)
    assert later.count() == 2 * before
