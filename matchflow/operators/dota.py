"""Dota features: per-match team totals, yearly win rates and profiles,
two-sided match rows, series outcomes and pair labels.

Inputs are distinct contests, player lines and series results. The heavy
inputs (player lines) are aggregated per (match, team) before anything is
joined to them, so later joins see one row per match and team.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.functions.numbers import bucket, count_true, percent_half_up, ratio
from matchflow.functions.text import year_prefix
from matchflow.sources.tables import DOTA_MEASURES

MEASURES = list(DOTA_MEASURES)
PROFILE_FEATURES = MEASURES + ["winrate"]


def team_participation(contests: DataFrame, squads: DataFrame) -> DataFrame:
    """Every (match, known team) on either side with that team's outcome.

    The sides are exploded so the join is an equi-join on team_id instead of a
    disjunctive join; a self-match gives one row, with side 1's flag.
    """
    teams = F.array_distinct(F.array("t1_id", "t2_id"))
    sides = (contests.select("match_id", "game", "t1_id", "t1_winner", "t2_winner",
                             year_prefix("ended_text").alias("year"),
                             F.explode(teams).alias("team_id"))
             .where(F.col("team_id").isNotNull()))
    known = squads.select("team_id").distinct()
    return (sides.join(known, "team_id", "left_semi")
            .select("match_id", "team_id", "game", "year",
                    F.when(F.col("team_id") == F.col("t1_id"), F.col("t1_winner"))
                    .otherwise(F.col("t2_winner")).alias("is_winner")))


def player_match_team(lines: DataFrame, contests: DataFrame, squads: DataFrame) -> DataFrame:
    """Distinct player lines with their match's game and year and the team name.

    Lines whose match is not in contests or whose team is not in squads are
    dropped. All measure columns are kept for the aggregates downstream.
    """
    matches = contests.select("match_id", "game", year_prefix("ended_text").alias("year"))
    teams = squads.select("team_id", "team_name")
    return lines.join(matches, "match_id").join(teams, "team_id")


def match_team_totals(pmt: DataFrame) -> DataFrame:
    """Sums of the eleven measures per dota (match, team), and the line count."""
    return (pmt.where(F.col("game") == "dota")
            .groupBy("match_id", "team_id")
            .agg(*[F.sum(m).alias(m) for m in MEASURES], F.count(F.lit(1)).alias("n_lines")))


def team_year_winrate(participation: DataFrame) -> DataFrame:
    """Per dota team and year: whole win percent over decided matches, match count."""
    return (participation.where(F.col("game") == "dota")
            .groupBy("team_id", "year")
            .agg(count_true(F.col("is_winner")).alias("_wins"),
                 F.count("is_winner").alias("_decided"),
                 F.count(F.lit(1)).alias("match_count"))
            .select("team_id", "year",
                    percent_half_up(F.col("_wins"), F.col("_decided"), 0).alias("winrate"),
                    "match_count"))


def dated_totals(totals: DataFrame, contests: DataFrame) -> DataFrame:
    """Match-team totals with the match's year and link."""
    return totals.join(contests.select("match_id", year_prefix("ended_text").alias("year"),
                                       "match_link"), "match_id")


def team_year_profile(dated: DataFrame, year_winrate: DataFrame) -> DataFrame:
    """Mean per-match totals per team and year, with the year's win rate."""
    means = (dated.groupBy("team_id", "year")
             .agg(*[F.avg(m).alias(m) for m in MEASURES]))
    return (means.join(year_winrate, ["team_id", "year"])
            .select("team_id", F.col("year").alias("year_of_game"), *MEASURES, "winrate",
                    "match_count"))


def attach_year_winrate(dated: DataFrame, year_winrate: DataFrame) -> DataFrame:
    """Each match-team total with its team's win rate and match count of the year."""
    return (dated.join(year_winrate, ["team_id", "year"])
            .select("match_id", "team_id", "year", *MEASURES, "winrate", "match_count"))


def team_vs_competitor(contests: DataFrame, profile: DataFrame) -> DataFrame:
    """Each dota match with both teams' profiles for its year, team 2's prefixed c_."""
    matches = (contests.where(F.col("game") == "dota")
               .select("match_id", "t1_id", "t2_id", "t1_winner",
                       year_prefix("ended_text").alias("game_year")))
    own = profile.select(F.col("team_id").alias("t1_id"), F.col("year_of_game").alias("game_year"),
                         *PROFILE_FEATURES)
    comp = profile.select(F.col("team_id").alias("t2_id"), F.col("year_of_game").alias("game_year"),
                          *[F.col(c).alias("c_" + c) for c in PROFILE_FEATURES])
    return (matches.join(own, ["t1_id", "game_year"]).join(comp, ["t2_id", "game_year"])
            .select("match_id", "t1_id", "t2_id", "t1_winner", "game_year",
                    *PROFILE_FEATURES, *["c_" + c for c in PROFILE_FEATURES]))


def series_games(results: DataFrame, contests: DataFrame) -> DataFrame:
    """Per-team game results joined to their match where the team played a side.

    An equi-join on match_link with the side test as a residual condition.
    """
    r = results.alias("r")
    m = contests.alias("m")
    cond = ((F.col("r.match_link") == F.col("m.match_link"))
            & ((F.col("r.team_id") == F.col("m.t1_id")) | (F.col("r.team_id") == F.col("m.t2_id"))))
    return r.join(m, cond).select(F.col("m.match_id"), F.col("r.match_link"),
                                  F.col("r.series_link"), F.col("r.team_id"), F.col("r.result"))


def series_outcome(games: DataFrame) -> DataFrame:
    """Per series and team: first game link, win percent and whether it counts as won.

    A result counts as a win when it starts with capital 'W'; a drawn series
    is won by both teams.
    """
    won = F.col("result").startswith("W")
    agg = (games.groupBy("series_link", "team_id")
           .agg(F.min("match_link").alias("min_series_match"), F.count(F.lit(1)).alias("games"),
                count_true(F.coalesce(won, F.lit(False))).alias("wins")))
    return agg.select("series_link", "team_id", "min_series_match", "games", "wins",
                      percent_half_up(F.col("wins"), F.col("games"), 1).alias("win_pct"),
                      F.when(F.lit(2) * F.col("wins") >= F.col("games"), F.lit(1))
                      .otherwise(F.lit(0)).alias("match_won"))


def reduce_games_to_series(outcome: DataFrame, dated: DataFrame) -> DataFrame:
    """Each series and team represented by its first game's totals and the outcome."""
    first = dated.select(F.col("match_link").alias("min_series_match"), "team_id", *MEASURES)
    return (outcome.join(first, ["min_series_match", "team_id"])
            .select("series_link", "team_id", "min_series_match", "win_pct", "match_won", *MEASURES))


def pair_majority_label(rows: DataFrame) -> DataFrame:
    """Per ordered pair: share of rows team 1 won; an even record is a win."""
    agg = (rows.where(F.col("t1_id").isNotNull() & F.col("t2_id").isNotNull())
           .groupBy("t1_id", "t2_id")
           .agg(F.count(F.lit(1)).alias("n_rows"), count_true(F.col("t1_winner")).alias("_wins")))
    return agg.select("t1_id", "t2_id", "n_rows",
                      ratio(F.col("_wins"), F.col("n_rows")).alias("win_share"),
                      (ratio(F.col("_wins"), F.col("n_rows")) >= 0.5).alias("win"))


DOTA_FEATURES = PROFILE_FEATURES + ["c_" + c for c in PROFILE_FEATURES]


def dota_training_set(tvc: DataFrame) -> DataFrame:
    """Distinct two-sided rows labelled by their pair's majority outcome."""
    labels = pair_majority_label(tvc).select("t1_id", "t2_id", "win")
    rows = tvc.select("t1_id", "t2_id", *DOTA_FEATURES).dropDuplicates()
    return (rows.join(labels, ["t1_id", "t2_id"])
            .select("t1_id", "t2_id",
                    *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in DOTA_FEATURES],
                    "win"))


def stand_in_probability(winrate: F.Column, c_winrate: F.Column) -> F.Column:
    """winrate / (winrate + c_winrate), 0.5 when that is undefined."""
    return F.coalesce(F.try_divide(winrate.cast("double"), (winrate + c_winrate).cast("double")),
                      F.lit(0.5))


def pair_split(rows: DataFrame, seed: int, test_share: int = 20) -> DataFrame:
    """Train or test per ordered pair, from the seed and the pair key only."""
    key = F.concat_ws("-", F.col("t1_id").cast("string"), F.col("t2_id").cast("string"))
    return rows.select("t1_id", "t2_id", key.alias("pair_key")).withColumn(
        "split", F.when(bucket(seed, "split", F.col("pair_key")) < test_share, F.lit("test"))
        .otherwise(F.lit("train")))
