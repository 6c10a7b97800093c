"""Offer status and the odds comparison: one row per distinct snapshot,
statuses that explain every unscored offer, and decisions that follow the
gap rule."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import duck
from matchflow import entrypoints

STATUSES = {"ok", "team_not_found", "no_match_data", "bad_odds"}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_offer_status_keeps_every_offer_once(spark, root, dataset):
    data_dir = os.path.join(root, dataset)
    got = entrypoints.offer_status(spark, data_dir).cache()
    want = dict(duck(data_dir).sql(
        "SELECT game, count(DISTINCT snapshot_id) FROM offer_snapshots GROUP BY game").fetchall())
    per_game = {r["game"]: (r["n"], r["n_ids"]) for r in got.groupBy("game").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("offer_id").alias("n_ids")).collect()}
    assert {g: n for g, (n, _) in per_game.items()} == want
    assert all(n == n_ids for n, n_ids in per_game.values())
    assert {r["status"] for r in got.select("status").distinct().collect()} <= STATUSES
    missing_team = F.col("team1_id").isNull() | F.col("team2_id").isNull()
    assert got.where(missing_team != (F.col("status") == "team_not_found")).count() == 0
    got.unpersist()


def test_compare_odds_follows_the_gap_rule(spark, root):
    data_dir = os.path.join(root, "sf0.001")
    got = entrypoints.compare_odds(spark, data_dir).cache()
    n_offers = duck(data_dir).sql(
        "SELECT count(DISTINCT snapshot_id) FROM offer_snapshots WHERE game = 'csgo'").fetchall()[0][0]
    assert got.count() == n_offers == got.select("offer_id").distinct().count()
    ok = got.where(F.col("status") == "ok")
    assert ok.where(F.col("p_win").isNull() | (F.col("p_win") < 0) | (F.col("p_win") > 1)).count() == 0
    assert ok.where(F.abs(F.col("p_win") + F.col("p_lose") - 1) > 1e-9).count() == 0
    assert ok.where(F.abs(F.col("gap") - (F.col("implied_prob") - F.col("p_win"))) > 1e-9).count() == 0
    act = F.abs(F.col("gap")) > 0.2
    assert ok.where(F.when(act, "act").otherwise("pass") != F.col("decision")).count() == 0
    unscored = got.where(F.col("status").isin("team_not_found", "no_match_data"))
    assert unscored.where(F.col("p_win").isNotNull() | F.col("decision").isNotNull()).count() == 0
    got.unpersist()


def test_named_teams_get_the_probability_of_their_offers(spark, root):
    data_dir = os.path.join(root, "odd")
    offers = entrypoints.compare_all_games(spark, data_dir).cache()
    answers = entrypoints.predict_named_teams(spark, data_dir).cache()
    assert answers.count() == offers.select("game", "team1", "team2").distinct().count()
    both = offers.withColumnRenamed("p_win", "p").drop("p_lose").join(
        answers.withColumnRenamed("status", "answer"), ["game", "team1", "team2"])
    assert both.count() == offers.count()
    assert both.where(~F.col("p").eqNullSafe(F.col("p_win"))).count() == 0
    same = F.when(F.col("status") == "bad_odds", F.lit("ok")).otherwise(F.col("status"))
    assert both.where(same != F.col("answer")).count() == 0

    # Requests of their own, with other white space and case, get the same answers.
    known = [answers.where((F.col("game") == g) & (F.col("status") == "ok")).first() for g in ("dota", "lol")]
    asked = [(r["game"], f" {r['team1'].upper()}\t", r["team2"]) for r in known]
    asked += [asked[0], ("lol", "nobody knows them", known[1]["team2"])]
    found = {r["team1"]: r for r in entrypoints.predict_named_teams(
        spark, data_dir, spark.createDataFrame(asked, "game string, team1 string, team2 string")).collect()}
    assert [found[a[1]]["p_win"] for a in asked[:2]] == [r["p_win"] for r in known] and len(found) == 3
    assert found["nobody knows them"]["status"] == "team_not_found"
    offers.unpersist()
    answers.unpersist()


def test_offers_are_read_twice_per_game(spark, root):
    """Once for the distinct pairs, which are stored, and once for the offers themselves."""
    from matchflow.plans import games
    t = entrypoints._tables(spark, os.path.join(root, "sf0.001"))
    for game in games.GAMES:
        plan = games.offer_status(game, t)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("snapshot_id") and plan.count("Relation [snapshot_id") <= 1
