"""Tables that several jobs make and read."""

from __future__ import annotations

from pyspark.sql import functions as F

from matchflow.sources import sinks


def test_a_table_stored_by_two_jobs_keeps_its_first_files(spark, tmp_path):
    path = f"{tmp_path}/table"
    readers = []

    def slower():
        # While this job makes the table, another one stores it and starts to read.
        readers.append(sinks.remembered(spark, path, lambda: spark.range(5).toDF("id")))
        return spark.range(5).toDF("id")

    later = sinks.remembered(spark, path, slower)
    assert readers[0].agg(F.sum("id")).first()[0] == later.agg(F.sum("id")).first()[0] == 10
