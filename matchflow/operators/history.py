"""Win records from match history: per side, per team, per ordered pair, and
leak-free records from strictly earlier days.

Inputs are contests rows with exact repeats already removed. All aggregates
are algebraic (counts and sums), so Spark combines them map-side before the
shuffle and a team that plays far more than the rest costs no straggler task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchflow.functions.numbers import count_true, ratio, sum_true
from matchflow.operators.ranking import global_row_number


def unpivot_sides(contests: DataFrame) -> DataFrame:
    """One row per match side with a known team and that side's own flag.

    Both sides come from one scan through ``inline``; a self-match gives two
    rows, a side with a null team id none.
    """
    sides = F.array(
        F.struct(F.col("match_id"), F.lit(1).alias("side"), F.col("t1_id").alias("team_id"),
                 F.col("t1_winner").alias("is_winner")),
        F.struct(F.col("match_id"), F.lit(2).alias("side"), F.col("t2_id").alias("team_id"),
                 F.col("t2_winner").alias("is_winner")),
    )
    return contests.select(F.inline(sides)).where(F.col("team_id").isNotNull())


def team_winrate(sides: DataFrame) -> DataFrame:
    """Per team: sides played (null outcomes included), wins and win rate."""
    return (sides.groupBy("team_id")
            .agg(sum_true(F.col("is_winner")).alias("wins"), F.count(F.lit(1)).alias("games"))
            .select("team_id", "wins", "games",
                    ratio(F.col("wins"), F.col("games")).alias("winrate")))


def head_to_head(contests: DataFrame) -> DataFrame:
    """Per ordered pair (team_1_id, team_2_id): games and team-1 wins."""
    return (contests.where(F.col("t1_id").isNotNull() & F.col("t2_id").isNotNull())
            .groupBy(F.col("t1_id").alias("team_1_id"), F.col("t2_id").alias("team_2_id"))
            .agg(sum_true(F.col("t1_winner")).alias("wins_"), F.count(F.lit(1)).alias("games_"))
            .select("team_1_id", "team_2_id", "wins_", "games_",
                    ratio(F.col("wins_"), F.col("games_")).alias("winrate_against_each_other")))


def teams_by_games(winrate: DataFrame) -> DataFrame:
    """Teams ranked by games played, most first, ties to the smaller id."""
    order = [F.col("games").desc(), F.col("team_id").asc()]
    ranked = global_row_number(winrate, order, "rank")
    return ranked.select("rank", "team_id", "games", "wins", "winrate").orderBy(*order)


def team_or_pair_stats(winrate: DataFrame, h2h: DataFrame, team_id: int,
                       opponent_id: int | None = None) -> DataFrame:
    """The record of one team, and of one ordered pair when an opponent is given.

    Any id is an ordinary team (0 included); an unknown team gives no row. A
    pair that never met has 0 games and wins; wins are null when the pair met
    but no outcome is known.
    """
    team = winrate.where(F.col("team_id") == F.lit(team_id))
    if opponent_id is None:
        return team.select("team_id", "wins", "games", "winrate",
                           F.lit(None).cast("long").alias("pair_games"),
                           F.lit(None).cast("long").alias("pair_wins"))
    pair = (h2h.where((F.col("team_1_id") == F.lit(team_id))
                      & (F.col("team_2_id") == F.lit(opponent_id)))
            .select(F.col("team_1_id").alias("team_id"), F.col("games_").alias("pair_games"),
                    F.col("wins_").alias("pair_wins")))
    return (team.join(pair, "team_id", "left")
            .select("team_id", "wins", "games", "winrate",
                    F.coalesce("pair_games", F.lit(0)).cast("long").alias("pair_games"),
                    F.when(F.col("pair_games").isNull(), F.lit(0)).otherwise(F.col("pair_wins"))
                    .cast("long").alias("pair_wins")))


def _prior_totals(daily: DataFrame, keys: list[str]) -> DataFrame:
    """Running totals of earlier days only, per key, over per-day aggregates.

    Aggregating to one row per key and day first bounds each window partition
    by the number of days, however many games a key has.
    """
    w = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return daily.select(*keys, "day",
                        F.coalesce(F.sum("day_games").over(w), F.lit(0)).alias("prior_games"),
                        F.coalesce(F.sum("day_wins").over(w), F.lit(0)).alias("prior_wins"))


def prior_team_form(sides: DataFrame, contests: DataFrame) -> DataFrame:
    """Per match side: the team's games and wins on strictly earlier days."""
    dated = sides.join(contests.select("match_id", F.to_date("ended_at").alias("day")), "match_id")
    daily = (dated.groupBy("team_id", "day")
             .agg(F.count(F.lit(1)).alias("day_games"), count_true(F.col("is_winner")).alias("day_wins")))
    prior = _prior_totals(daily, ["team_id"])
    return (dated.join(prior, ["team_id", "day"])
            .select("match_id", "side", "team_id",
                    F.col("prior_games").cast("long").alias("prior_games"),
                    F.col("prior_wins").cast("long").alias("prior_wins"),
                    ratio(F.col("prior_wins"), F.col("prior_games")).alias("prior_winrate")))


def prior_head_to_head(contests: DataFrame) -> DataFrame:
    """Per match: its ordered pair's games and team-1 wins on earlier days."""
    dated = (contests.where(F.col("t1_id").isNotNull() & F.col("t2_id").isNotNull())
             .select("match_id", "t1_id", "t2_id", "t1_winner", F.to_date("ended_at").alias("day")))
    daily = (dated.groupBy("t1_id", "t2_id", "day")
             .agg(F.count(F.lit(1)).alias("day_games"), count_true(F.col("t1_winner")).alias("day_wins")))
    prior = _prior_totals(daily, ["t1_id", "t2_id"])
    return (dated.join(prior, ["t1_id", "t2_id", "day"])
            .select("match_id", "t1_id", "t2_id",
                    F.col("prior_games").cast("long").alias("prior_games"),
                    F.col("prior_wins").cast("long").alias("prior_wins"),
                    ratio(F.col("prior_wins"), F.col("prior_games")).alias("prior_winrate")))
