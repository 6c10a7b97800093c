"""The copies of matches without head-to-head columns."""

from __future__ import annotations

from matchflow.operators import csgo


def test_cold_copies_come_from_the_matches_already_built(spark):
    rows = spark.createDataFrame([(1, 2, 3, 0.5)], "match_id long, wins_ long, games_ long, "
                                                   "winrate_against_each_other double")
    both = csgo.augment_cold_start(rows)
    assert sorted(map(tuple, both.collect()), key=lambda r: r[-1]) == [
        (1, 2, 3, 0.5, False), (1, None, None, None, True)]
    assert both._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") == 1
