"""League of Legends features: packed statistics unpacked, pair win rates,
per-name profiles, the merge of parsed and averaged rows, and the training
table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchflow.functions.numbers import count_true, ratio
from matchflow.functions.text import record_counts, value_pct
from matchflow.sources.tables import LOL_MAIN_ONLY, LOL_PACKED, LOL_SHARED

SHARED = list(LOL_SHARED)
MAIN_ONLY = list(LOL_MAIN_ONLY)
# The 32 model features: fifteen own, cs and wards per minute, fifteen opponent.
FEATURES = SHARED + MAIN_ONLY + ["c_" + c for c in SHARED]
PACKED_VALUES = ["dragon_game", "herald_game", "nashors_game"]


def _packed_columns(prefix: str) -> list:
    games, rate = record_counts(prefix + "win_to_lose")
    cols = [rate.alias(prefix + "win_rate"), games.alias(prefix + "n_games")]
    for name in PACKED_VALUES:
        value, pct = value_pct(prefix + name)
        cols += [value.alias(f"{prefix}{name}_value"), pct.alias(f"{prefix}{name}_pct")]
    return cols


def expand_packed_stats(matchups: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Numeric columns unpacked from both teams' records and value texts."""
    keep = keep if keep is not None else ["match_url", "team_id"]
    return matchups.select(*keep, *_packed_columns(""), *_packed_columns("c_"))


def pair_winrate(rows: DataFrame) -> DataFrame:
    """Share of main-team wins per (name, c_name), null outcomes skipped.

    Aggregated per pair (combined map-side) and joined back, instead of a
    window that would sort a popular pair's rows in one task.
    """
    keyed = rows.where(F.col("name").isNotNull() & F.col("c_name").isNotNull())
    rates = (keyed.groupBy("name", "c_name")
             .agg(count_true(F.col("main_team_won")).alias("_w"), F.count("main_team_won").alias("_n"))
             .select("name", "c_name", ratio(F.col("_w"), F.col("_n")).alias("main_team_against_comp_winrate")))
    return rows.join(rates, ["name", "c_name"], "left")


def pair_winrate_window(matchups: DataFrame) -> DataFrame:
    return pair_winrate(matchups).select("match_url", "team_id", "name", "c_name", "main_team_won",
                                         "main_team_against_comp_winrate")


def team_profile_mean(averaged: DataFrame) -> DataFrame:
    """Mean of each main-team feature per (exact) team name."""
    return (averaged.where(F.col("name").isNotNull()).groupBy("name")
            .agg(*[F.avg(c).alias(c) for c in SHARED + MAIN_ONLY]))


def build_averages(matchups: DataFrame, contests: DataFrame) -> DataFrame:
    """Both teams' averages over their games of strictly earlier days, one row per dated game and team.

    A game's day is that of the contest whose number ends ``match_url``; rows without one are
    left out. Statistics are summed per team and day first, so the running sums see one row a day.
    """
    number = F.expr("try_cast(regexp_extract(match_url, '/([0-9]+)$', 1) as bigint)")
    days = contests.select(F.col("match_id").alias("_match"), F.to_date("ended_at").alias("day"))
    rows = matchups.withColumn("_match", number).join(days, "_match")
    read = {"avg": F.col("main_team_won").cast("double")} | {
        c: value_pct(c)[0] for c in PACKED_VALUES if c in SHARED}
    own = SHARED + MAIN_ONLY
    daily = rows.groupBy("team_id", "day").agg(*[
        f(read.get(c, F.col(c))).alias(p + c) for c in own for p, f in (("sum_", F.sum), ("n_", F.count))])
    wanted = rows.select(F.explode(F.array("team_id", "c_team_id")).alias("team_id"), "day") \
        .where("team_id is not null").distinct()
    earlier = Window.partitionBy("team_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    so_far = wanted.join(daily, ["team_id", "day"], "left").select(
        "team_id", "day", *[ratio(F.sum("sum_" + c).over(earlier), F.sum("n_" + c).over(earlier)).alias(c)
                            for c in own])
    other = so_far.select(F.col("team_id").alias("c_team_id"), "day", *[F.col(c).alias("c_" + c) for c in SHARED])
    keys = ["match_url", "team_id", "c_team_id", "name", "c_name", "main_team_won"]
    return rows.select(*keys, "day").join(so_far, ["team_id", "day"], "left") \
        .join(other, ["c_team_id", "day"], "left").select(*keys, *FEATURES)


def lol_training_set(averaged: DataFrame) -> DataFrame:
    """Labelled averaged rows with the 32 features, missing as 0."""
    rows = averaged.where(F.col("main_team_won").isNotNull())
    return rows.select("match_url", "name", "c_name", "main_team_won",
                       *[F.coalesce(F.nanvl(F.col(c), F.lit(None).cast("double")), F.lit(0.0)).alias(c)
                         for c in FEATURES])


# Columns dropped before training or scoring, by profile.
PACKED_AND_CONTEXT = [*LOL_PACKED, *["c_" + c for c in LOL_PACKED], "season", "c_season", "region",
                      "c_region"]
PREDICT_EXTRA = ["match_url", "c_match_url", "ffs", "c_ffs"]
NAME_COLUMNS = ["name", "c_name"]
ID_COLUMNS = ["team_id", "c_team_id"]


def drop_by_profile(df: DataFrame, profile: str, keep_names: bool = False) -> DataFrame:
    """Drop packed texts, season and region, plus per profile:
    'predict' also URLs, ffs and (unless ``keep_names``) names;
    'main' also names and team ids. Other profiles are refused."""
    if profile == "predict":
        cols = PACKED_AND_CONTEXT + PREDICT_EXTRA + ([] if keep_names else NAME_COLUMNS)
    elif profile == "main":
        cols = PACKED_AND_CONTEXT + NAME_COLUMNS + ID_COLUMNS
    else:
        raise ValueError(f"unknown column profile {profile!r}; use 'predict' or 'main'")
    return df.drop(*[c for c in cols if c in df.columns])


def parsed_matchups(matchups: DataFrame) -> DataFrame:
    """lol_matchups with packed texts unpacked and the pair win rate added."""
    expanded = matchups.select("*", *_packed_columns(""), *_packed_columns("c_"))
    return pair_winrate(expanded)


def merge_feature_versions(parsed: DataFrame, averaged: DataFrame) -> DataFrame:
    """Inner join of parsed and averaged rows on (match_url, name).

    Shared column names get ``_x`` (parsed) and ``_y`` (averaged); null keys
    join nothing; missing features become 0 while labels stay as they are.
    """
    keys = ["match_url", "name"]
    a = averaged if "main_team_against_comp_winrate" in averaged.columns else pair_winrate(averaged)
    shared = [c for c in parsed.columns if c in a.columns and c not in keys]
    left = parsed.select(*keys, *[F.col(c).alias(c + "_x") if c in shared else F.col(c)
                                  for c in parsed.columns if c not in keys])
    right = a.select(*keys, *[F.col(c).alias(c + "_y") if c in shared else F.col(c)
                              for c in a.columns if c not in keys])
    joined = (left.where(F.col("match_url").isNotNull() & F.col("name").isNotNull())
              .join(right, keys))
    numeric = [f.name for f in joined.schema.fields
               if isinstance(f.dataType, (T.DoubleType, T.LongType, T.IntegerType))
               and f.name not in ("team_id", "c_team_id")]
    return joined.select(*[F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")),
                                      F.lit(0.0)).alias(c)
                           if c in numeric else F.col(c) for c in joined.columns])


def lol_extended_set(merged: DataFrame) -> DataFrame:
    """Every floating-point column of the merged rows as a feature, with the
    label ``main_team_won_x`` and the keys; unlabelled rows are left out."""
    doubles = [f.name for f in merged.schema.fields if isinstance(f.dataType, T.DoubleType)]
    return (merged.where(F.col("main_team_won_x").isNotNull())
            .select("match_url", "name", "main_team_won_x", *doubles))
