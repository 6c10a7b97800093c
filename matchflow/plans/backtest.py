"""Check past decisions against the matches they were about.

Models and features come from the past alone: everything that was played before the
first of the offers was captured. What happened later is used only to judge.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchflow.functions.text import parse_decimal
from matchflow.plans.compare import decided, scored_pairs, unscored
from matchflow.plans.games import GAMES, SPECS, Tables, training_rows
from matchflow.plans.training import fit_preset
from matchflow.session import ensure_checkpoint_dir


def tables_before(t: Tables, moment: Column) -> Tables:
    """The tables as far as they tell of contests that ended before ``moment``."""
    played = t.raw("contests").where(F.col("ended_at") < moment).select("match_id").distinct()

    def until(read):
        def table(name: str) -> DataFrame:
            rows = read(name)
            if name == "contests":
                return rows.where(F.col("ended_at") < moment)
            if name == "player_lines":
                return rows.join(played, "match_id", "left_semi")
            if name == "lol_averaged":
                number = F.expr("try_cast(regexp_extract(match_url, '/([0-9]+)$', 1) as bigint)")
                return rows.join(played, number == played["match_id"], "left_semi")
            return rows
        return table
    return Tables(until(t.distinct), until(t.raw))


def settled_with_outcome(settled: DataFrame, contests: DataFrame, moment: Column) -> DataFrame:
    """Offers on contests decided at ``moment`` or later, with ``y``, 1 where team 1 won."""
    known = contests.where((F.col("ended_at") >= moment) & F.col("t1_winner").isNotNull()).select(
        "match_id", F.col("t1_winner").cast("double").alias("y"))
    return settled.join(known, "match_id").select(
        "offer_id", "game", "bookmaker", "team1", "team2", F.lit(None).cast("string").alias("date"),
        parse_decimal("team_1_rate").alias("team_1_odds"), "y")


def backtest(t: Tables, settled: DataFrame, seed: int) -> DataFrame:
    """Per game and bookmaker, how near the model and the bookmaker came to the outcomes.

    ``settled`` has one row per offer. The distance is the Brier score (mean squared error
    of the probability) over offers that could be scored, and over those to act on.
    A game whose past has no match, or only one kind of outcome, scores none.
    """
    ensure_checkpoint_dir(settled.sparkSession)
    first = settled.agg(F.min("captured_at").cast("string")).first()[0]
    moment = F.lit(first).cast(settled.schema["captured_at"].dataType)
    past = tables_before(t, moment)
    offers = settled_with_outcome(settled, t.distinct("contests"), moment).checkpoint()
    also, rows = ("bookmaker", "y"), []
    for game in GAMES:
        own = offers.where(F.col("game") == game)
        known = training_rows(game, past, seed).checkpoint()
        if known.select("label").distinct().count() < 2:
            rows.append(unscored(own, "no_model", also))
            continue
        model = fit_preset(known, SPECS[game].features, seed)
        rows.append(decided(own, scored_pairs(past, game, own, model), also))
    act = F.col("decision") == "act"

    def brier(p: str, condition: Column) -> Column:
        return F.avg(F.when(condition, F.pow(F.col(p) - F.col("y"), 2)))
    scored = F.col("status") == "ok"
    return reduce(DataFrame.unionByName, rows).groupBy("game", "bookmaker").agg(
        F.count("*").alias("n_offers"), F.count_if(scored).alias("n_scored"), F.count_if(act).alias("n_act"),
        brier("p_win", scored).alias("model_brier"), brier("implied_prob", scored).alias("bookmaker_brier"),
        brier("p_win", act).alias("act_model_brier"), brier("implied_prob", act).alias("act_bookmaker_brier"))
