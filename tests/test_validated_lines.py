"""How raw player lines are split into known and orphaned ones."""

from __future__ import annotations

from matchflow.sources import loaders


def test_player_lines_are_shuffled_once_by_match(spark):
    # Made-up lines: one occurs twice, and match 3 is unknown.
    lines = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (3, "c"), (3, "c")], "match_id long, player string")
    contests = spark.createDataFrame([(1,), (1,), (2,)], "match_id long")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        clean, orphans = loaders.split_player_lines(lines, contests)
        assert sorted(map(tuple, clean.collect())) == [(1, "a"), (1, "b")]
        assert [tuple(r) for r in orphans.collect()] == [(3, "c", "unknown_match")]
        for rows in (clean, orphans):
            plan = rows._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
            assert sum("Exchange hashpartitioning(match_id" in row for row in plan.splitlines()) == 2
            assert not any("Exchange hashpartitioning" in row and "player" in row for row in plan.splitlines())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
