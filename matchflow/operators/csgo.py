"""CS:GO features: per-team player statistics, two-sided match rows with
head-to-head records, the cold-start copy, sampling and splits.

Team profiles hold one row per team, so joining them to matches is a join
against a table bounded by the number of teams; Spark's adaptive execution
broadcasts it when its measured size is under the broadcast threshold and
splits skewed partitions of the match side otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.functions.numbers import bucket, ratio
from matchflow.operators.model import split_column

PROFILE_STATS = ["kddiffs", "fkdiff", "my_rate", "hs_rate", "page_rating"]
PROFILE_RECORD = ["wins", "games", "winrate"]
PROFILE = PROFILE_STATS + PROFILE_RECORD
H2H = ["wins_", "games_", "winrate_against_each_other"]

# The 19 model features in model order: eight per side, then head-to-head.
FEATURES = [c + "_n" for c in PROFILE] + [c + "_c" for c in PROFILE] + H2H
SIDE_COLUMNS = [c + "_n" for c in PROFILE] + [c + "_c" for c in PROFILE]


def csgo_matches(contests: DataFrame) -> DataFrame:
    return contests.where(F.col("game") == "csgo")


def lines_of_matches(lines: DataFrame, matches: DataFrame) -> DataFrame:
    """Distinct player lines whose match is in ``matches``.

    The semi-join comes first so that its output, hash-partitioned by
    match_id, already satisfies the distinct's clustering: one shuffle less.
    """
    return lines.join(matches.select("match_id"), "match_id", "left_semi").dropDuplicates()


def team_player_stats(lines: DataFrame) -> DataFrame:
    """Per team: mean K/D and first-kill differences, kill and headshot rates,
    and mean rating (rating2, else rating1). Ratios are null on a zero sum."""
    return (lines.where(F.col("team_id").isNotNull())
            .groupBy("team_id")
            .agg(F.avg("kd_diff").alias("kddiffs"), F.avg("fk_diff").alias("fkdiff"),
                 F.sum("kills").alias("_k"), F.sum("assists").alias("_a"),
                 F.sum("deaths").alias("_d"), F.sum("headshots").alias("_hs"),
                 F.avg(F.coalesce("rating2", "rating1")).alias("page_rating"))
            .select("team_id", "kddiffs", "fkdiff",
                    ratio(F.col("_k") + F.col("_a"), F.col("_d")).alias("my_rate"),
                    ratio(F.col("_hs"), F.col("_k")).alias("hs_rate"), "page_rating"))


def team_profiles(stats: DataFrame, winrate: DataFrame) -> DataFrame:
    """Teams with both a player-statistics row and a win record."""
    return stats.join(winrate, "team_id").select("team_id", *PROFILE)


def _side(profiles: DataFrame, key: str, suffix: str) -> DataFrame:
    return profiles.select(F.col("team_id").alias(key), *[F.col(c).alias(c + suffix) for c in PROFILE])


def enrich_both_sides(matches: DataFrame, profiles: DataFrame) -> DataFrame:
    """Matches with both teams' profiles, team 1 suffixed _n and team 2 _c."""
    base = (matches.where(F.col("t1_id").isNotNull() & F.col("t2_id").isNotNull())
            .select("match_id", F.col("t1_id").alias("team_1_id"),
                    F.col("t2_id").alias("team_2_id"), "t1_winner"))
    return (base.join(_side(profiles, "team_1_id", "_n"), "team_1_id")
            .join(_side(profiles, "team_2_id", "_c"), "team_2_id")
            .select("match_id", "team_1_id", "team_2_id", "t1_winner", *SIDE_COLUMNS))


def attach_head_to_head(enriched: DataFrame, h2h: DataFrame) -> DataFrame:
    """Each enriched match with its ordered pair's record (its own game included)."""
    return (enriched.join(h2h, ["team_1_id", "team_2_id"], "left")
            .select("match_id", "team_1_id", "team_2_id", "t1_winner", *SIDE_COLUMNS, *H2H))


def augment_cold_start(with_h2h: DataFrame) -> DataFrame:
    """Every match twice, with its head-to-head columns (cold false) and without
    them (cold true), so a model also learns unmet pairs."""
    both = with_h2h.withColumn("cold", F.explode(F.array(F.lit(False), F.lit(True))))
    return both.withColumns({c: F.when(~F.col("cold"), F.col(c)) for c in H2H})


def sample_rows(rows: DataFrame, seed: int, keep_percent: int = 75) -> DataFrame:
    """About ``keep_percent`` of matches, whole matches at a time, reproducibly."""
    return rows.where(bucket(seed, "sample", F.col("match_id")) < keep_percent)


def holdout_split(rows: DataFrame, seed: int, test_percent: int = 20) -> DataFrame:
    """'test' for about ``test_percent`` of matches, else 'train'; both rows of a
    match share the split."""
    return rows.withColumn("split", split_column(F.col("match_id"), seed, test_percent))


def fill_features(df: DataFrame, features: list[str]) -> DataFrame:
    """Features as doubles with null (and NaN) replaced by 0.0."""
    others = [c for c in df.columns if c not in features]
    return df.select(*others, *[F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")),
                                           F.lit(0.0)).alias(c) for c in features])


def assemble_features(rows: DataFrame) -> DataFrame:
    """Label and ordered 19-feature list of the labelled rows, missing as 0."""
    filled = fill_features(rows.where(F.col("t1_winner").isNotNull()), FEATURES)
    return filled.select("match_id", "cold",
                         F.when(F.col("t1_winner"), F.lit(1.0)).otherwise(F.lit(0.0)).alias("label"),
                         F.array(*[F.col(c) for c in FEATURES]).alias("features"))


def cold_start_matchup(pairs: DataFrame, profiles: DataFrame, h2h: DataFrame) -> DataFrame:
    """Feature rows for chosen team pairs; head-to-head is 0 for unmet pairs."""
    base = pairs.select(F.col("t1_id").alias("team_1_id"), F.col("t2_id").alias("team_2_id")).distinct()
    joined = (base.join(_side(profiles, "team_1_id", "_n"), "team_1_id")
              .join(_side(profiles, "team_2_id", "_c"), "team_2_id")
              .join(h2h, ["team_1_id", "team_2_id"], "left"))
    return joined.select("team_1_id", "team_2_id", *SIDE_COLUMNS,
                         F.when(F.col("games_").isNull(), F.lit(0)).otherwise(F.col("wins_"))
                         .cast("long").alias("wins_"),
                         F.coalesce("games_", F.lit(0)).cast("long").alias("games_"),
                         F.coalesce("winrate_against_each_other", F.lit(0.0))
                         .alias("winrate_against_each_other"))
