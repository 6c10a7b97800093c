"""Whole jobs around decisions: checking them against outcomes, making them from pages and from a stream."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from matchflow.plans import backtest
from matchflow.plans.games import Tables

CONTEST = "match_id long, game string, ended_at timestamp, t1_winner boolean"
OFFER = ("offer_id long, match_id long, captured_at timestamp, bookmaker string, game string, team1 string, "
         "team2 string, team_1_rate string, team_2_rate string")


def day(n):
    return datetime(2024, 1, n)


@pytest.fixture
def made(spark):
    """Made-up contests, player lines and lol rows around the first capture on 10 January."""
    tables = {
        "contests": spark.createDataFrame(
            [(1, "csgo", day(9), True), (2, "lol", day(8), True), (3, "csgo", day(10), True), (4, "csgo", day(12), False),
             (5, "csgo", day(13), None), (6, "dota", day(14), True)], CONTEST),
        "player_lines": spark.createDataFrame([(i, i * 10) for i in (1, 1, 3, 6, 99)], "match_id long, kills long"),
        "lol_averaged": spark.createDataFrame([("/m/2",), ("/m/3",), ("/m/2/x",), (None,)], "match_url string"),
        "squads": spark.createDataFrame([(1,)], "team_id long")}
    return Tables(tables.get, tables.get)


def test_the_past_ends_with_the_first_capture(made):
    past = backtest.tables_before(made, F.lit("2024-01-10").cast("timestamp"))
    for read in (past.raw, past.distinct):
        assert sorted(r["match_id"] for r in read("contests").collect()) == [1, 2]
        assert [r["match_id"] for r in read("player_lines").collect()] == [1, 1]
        assert [r["match_url"] for r in read("lol_averaged").collect()] == ["/m/2"]
        assert read("squads").count() == 1


def test_backtest_measures_model_and_bookmaker(spark, made, monkeypatch):
    """Team A is given 0.9 and team B 0.4 by a stand-in for the model; the rest is worked by hand."""
    settled = spark.createDataFrame(
        [(1, 3, day(10), "one", "csgo", "A", "x", "2.0", ""), (2, 4, day(11), "one", "csgo", "B", "x", "2.5", ""),
         (3, 4, day(11), "one", "csgo", "A", "x", "-", ""), (4, 5, day(11), "one", "csgo", "A", "x", "2.0", ""),
         (5, 1, day(11), "one", "csgo", "A", "x", "2.0", ""), (6, None, day(11), "one", "csgo", "A", "x", "2", ""),
         (7, 3, day(12), "two", "csgo", "unknown", "x", "2.0", ""), (8, 6, day(13), "two", "dota", "A", "x", "2", "")],
        OFFER)
    seen = []

    def rows(game, past, seed):
        seen.append((game, past.raw("contests").count()))
        return spark.createDataFrame([("a", 0.0), ("b", 1.0 if game == "csgo" else 0.0)], "key string, label double")

    def scored(past, game, asked, model):
        p = F.when(F.col("team1") == "A", 0.9).when(F.col("team1") == "B", 0.4)
        return asked.select("team1", "team2").distinct().select(
            "*", F.when(p.isNull(), "team_not_found").alias("resolution"), p.alias("p_win"))
    monkeypatch.setattr(backtest, "training_rows", rows)
    monkeypatch.setattr(backtest, "fit_preset", lambda *_: None)
    monkeypatch.setattr(backtest, "scored_pairs", scored)
    found = {(r["game"], r["bookmaker"]): [None if x is None else round(x, 6) for x in r[2:]]
             for r in backtest.backtest(made, settled, 7).collect()}
    # Offer 1: won, model 0.9, odds 0.5, acted on. Offer 2: lost, both 0.4. Offer 3 has no odds.
    assert found == {("csgo", "one"): [3, 2, 1, 0.085, 0.205, 0.01, 0.25],
                     ("csgo", "two"): [1, 0, 0, None, None, None, None],
                     ("dota", "two"): [1, 0, 0, None, None, None, None]}
    assert seen == [("csgo", 2), ("dota", 2), ("lol", 2)]
