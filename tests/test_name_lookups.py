"""How names are looked up in the stored ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from matchflow.operators import resolve


def _final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_substrings_of_many_names_are_not_broadcast(spark):
    # Made-up teams: every name has hundreds of substrings.
    teams = spark.range(500).select(F.col("id").alias("team_id"),
                                    F.sha1(F.col("id").cast("string")).alias("team_name"))
    names = teams.where("team_id < 5").select(F.substring("team_name", 3, 20).alias("name"))
    for game, find in (("lol", resolve.resolve_substring), ("dota", resolve.resolve_word_key_fallback)):
        found = find(names, teams.withColumn("game", F.lit(game)))
        assert sorted(r["team_id"] for r in found.collect()) == [0, 1, 2, 3, 4]
        broadcasts = [part.split("Exchange")[0] for part in _final_plan(found).split("BroadcastExchange")[1:]]
        assert not any("Generate explode" in part for part in broadcasts)
