"""Small hand-worked cases: nulls, ties, self-matches and malformed text."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from matchflow.functions import text as tx
from matchflow.operators import dota, history, lol, odds, resolve
from matchflow.operators.model import probability_metrics

CONTEST_COLS = "match_id long, t1_id long, t2_id long, t1_winner boolean, t2_winner boolean, ended_text string, ended_at timestamp_ntz, game string"

# Six matches of one year: (t1, t2, t1_winner, t2_winner), including a null
# outcome, a null second team and a self-match.
SIX = [(1, 2, True, False), (1, 2, False, True), (2, 1, True, False), (1, 2, None, None),
       (1, None, True, False), (3, 3, True, False)]


@pytest.fixture()
def six(spark):
    rows = [(i + 1, a, b, w1, w2, "2021-05-0%d" % (i + 1), datetime(2021, 5, i + 1), "dota")
            for i, (a, b, w1, w2) in enumerate(SIX)]
    return spark.createDataFrame(rows, CONTEST_COLS)


def as_dict(df, key, *cols):
    return {r[key]: tuple(r[c] for c in cols) for r in df.collect()}


def test_team_winrate(six):
    got = as_dict(history.team_winrate(history.unpivot_sides(six)), "team_id", "wins", "games")
    assert got == {1: (2, 5), 2: (2, 4), 3: (1, 2)}


def test_head_to_head(six):
    got = {(r.team_1_id, r.team_2_id): (r.wins_, r.games_) for r in history.head_to_head(six).collect()}
    assert got == {(1, 2): (1, 3), (2, 1): (1, 1), (3, 3): (1, 1)}


def test_team_year_winrate(spark, six):
    squads = spark.createDataFrame([(1,), (2,), (3,)], "team_id long")
    got = as_dict(dota.team_year_winrate(dota.team_participation(six, squads)), "team_id",
                  "winrate", "match_count")
    assert got == {1: (50.0, 5), 2: (67.0, 4), 3: (100.0, 1)}


def test_pair_majority_label_counts_null_as_loss(spark):
    rows = spark.createDataFrame([(1, 2, True), (1, 2, False), (1, 2, None), (3, 4, True), (3, 4, False)],
                                 "t1_id long, t2_id long, t1_winner boolean")
    got = {(r.t1_id, r.t2_id): (r.n_rows, round(r.win_share, 6), r.win)
           for r in dota.pair_majority_label(rows).collect()}
    assert got == {(1, 2): (3, round(1 / 3, 6), False), (3, 4): (2, 0.5, True)}


def test_pair_winrate_window(spark):
    rows = spark.createDataFrame(
        [("u1", 1, "a", "b", True), ("u2", 1, "a", "b", False), ("u3", 1, "a", "b", None),
         ("u4", 1, None, "b", True)],
        "match_url string, team_id long, name string, c_name string, main_team_won boolean")
    got = {r.match_url: r.main_team_against_comp_winrate for r in lol.pair_winrate_window(rows).collect()}
    assert got == {"u1": 0.5, "u2": 0.5, "u3": 0.5, "u4": None}


def test_prior_form_sees_only_earlier_days(spark):
    rows = [(1, 1, 2, True, False, "2021", datetime(2021, 1, 1, 10), "csgo"),
            (2, 1, 2, False, True, "2021", datetime(2021, 1, 1, 20), "csgo"),
            (3, 1, 2, True, False, "2021", datetime(2021, 1, 2, 9), "csgo")]
    c = spark.createDataFrame(rows, CONTEST_COLS)
    got = {(r.match_id, r.side): (r.prior_games, r.prior_wins)
           for r in history.prior_team_form(history.unpivot_sides(c), c).collect()}
    assert got[(1, 1)] == (0, 0) and got[(2, 1)] == (0, 0) and got[(3, 1)] == (2, 1)
    h2h = {r.match_id: (r.prior_games, r.prior_wins, r.prior_winrate)
           for r in history.prior_head_to_head(c).collect()}
    assert h2h[1] == (0, 0, None) and h2h[3] == (2, 1, 0.5)


def test_team_or_pair_stats_team_zero_is_a_team(spark):
    c = spark.createDataFrame([(1, 0, 5, True, False, "2020", datetime(2020, 1, 1), "csgo"),
                               (2, 5, 0, True, False, "2020", datetime(2020, 1, 2), "csgo")], CONTEST_COLS)
    wr = history.team_winrate(history.unpivot_sides(c))
    got = history.team_or_pair_stats(wr, history.head_to_head(c), 0, 5).collect()
    assert [(r.team_id, r.wins, r.games, r.pair_games, r.pair_wins) for r in got] == [(0, 1, 2, 1, 1)]
    assert history.team_or_pair_stats(wr, history.head_to_head(c), 99).count() == 0


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_record_and_value_parsing(spark):
    df = spark.createDataFrame([("12W - 4L",), ("0W - 0L",), ("12W",), (None,)], "v string")
    games, rate = tx.record_counts("v")
    assert [(r[0], r[1]) for r in df.select(games, rate).collect()] == [
        (16, 0.75), (0, None), (None, None), (None, None)]
    df = spark.createDataFrame([("2.15 (55.3%)",), ("1 (50%)",), ("2,15 (55%)",), (None,)], "v string")
    value, pct = tx.value_pct("v")
    assert [(r[0], r[1]) for r in df.select(value, pct).collect()] == [
        (2.15, 55.3), (1.0, 50.0), (None, None), (None, None)]


def test_link_title_and_team_splits(spark):
    assert one_column(spark, ["/team/4411/x", "/matches/32", "/a/99999999999999999999/b"], tx.link_id) == [
        4411, None, None]
    title = "Red Fox - Blue - Jay 812"
    assert one_column(spark, [title], tx.title_id) == ["812"]
    assert one_column(spark, [title], tx.title_text) == ["Red Fox - Blue - Jay"]
    assert one_column(spark, ["Red Fox - Blue - Jay"], tx.team_a) == ["Red Fox"]
    assert one_column(spark, ["Red Fox - Blue - Jay"], tx.team_b) == ["Blue - Jay"]
    assert one_column(spark, ["NoSpace"], tx.title_id) == [None]
    assert one_column(spark, ["NoSpace"], tx.title_text) == ["NoSpace"]


def test_name_keys(spark):
    assert one_column(spark, ["Team Alpha Gaming", "Steam", "\tMok.gg "], tx.strip_noise) == [
        "alpha", "s", "mok.gg"]
    assert one_column(spark, ["Žlutí_K.o 1"], tx.word_key) == ["žlutí_ko1"]


def test_decimal_odds(spark):
    got = one_column(spark, ["1.85", "1,85", "NaN", "", "-", "0", "1.0E3", " 2.5 ", "inf", "1e999", None],
                     tx.parse_decimal)
    assert got == [1.85, None, None, None, None, 0.0, 1000.0, 2.5, None, None, None]


def test_series_outcome_half_up_and_first_link(spark):
    games = spark.createDataFrame([("s", 1, "/matches/9", "W"), ("s", 1, "/matches/10", "L"),
                                   ("s", 2, "/matches/9", "Won"), ("s", 2, "/matches/10", "win")],
                                  "series_link string, team_id long, match_link string, result string")
    got = {r.team_id: (r.win_pct, r.match_won, r.min_series_match)
           for r in dota.series_outcome(games).collect()}
    assert got == {1: (50.0, 1, "/matches/10"), 2: (50.0, 1, "/matches/10")}


def test_decisions(spark):
    offers = spark.createDataFrame(
        [(1, "csgo", "a", "b", "d", 2.0, 0.75), (2, "csgo", "a", "b", "d", 2.0, 0.25),
         (3, "csgo", "a", "b", "d", 2.0, 0.3), (4, "csgo", "a", "b", "d", 0.0, 0.5),
         (5, "csgo", "a", "b", "d", None, 0.5)],
        "offer_id long, game string, team1 string, team2 string, date string, team_1_odds double, p double")
    got = {r.offer_id: (r.status, r.decision) for r in odds.odds_gap_decision(offers, F.col("p")).collect()}
    assert got == {1: ("ok", "act"), 2: ("ok", "act"), 3: ("ok", "pass"), 4: ("bad_odds", None),
                   5: ("bad_odds", None)}


def test_substring_resolution_prefers_exact_then_shortest(spark):
    names = spark.createDataFrame([("fox",), ("  FOX ",), ("",), ("50%",)], "name string")
    squads = spark.createDataFrame([(1, "lol", "red fox"), (2, "lol", "fox academy"), (3, "lol", "Fox"),
                                    (4, "lol", "x 50% y")], "team_id long, game string, team_name string")
    got = {r.name: r.team_id for r in resolve.resolve_substring(names, squads).collect()}
    assert got == {"fox": 3, "  FOX ": 3, "": None, "50%": 4}


def test_pair_candidates_zip_and_cycle(spark):
    offers = spark.createDataFrame([(7, "a", "b")], "offer_id long, team1 string, team2 string")
    resolved = spark.createDataFrame([("a", [1, 2, 3]), ("b", [8, 9])], "name string, team_ids array<bigint>")
    known = spark.createDataFrame([(2,), (9,), (3,), (8,)], "team_id long")
    got = [(r.try_pos, r.t1_id, r.t2_id, r.has_data, r.chosen)
           for r in resolve.pair_candidates(offers, resolved, known).orderBy("try_pos").collect()]
    assert got == [(0, 1, 8, False, False), (1, 2, 9, True, True), (2, 3, 8, True, False)]


def test_word_key_fallback(spark):
    names = spark.createDataFrame([("Zen-Mok",), ("mok",), ("",), ("nothing",)], "name string")
    squads = spark.createDataFrame([(5, "dota", "ZenMok"), (6, "dota", "MOKAR"), (4, "dota", "zen mok gg")],
                                   "team_id long, game string, team_name string")
    got = {r.name: (r.team_id, r.how) for r in resolve.resolve_word_key_fallback(names, squads).collect()}
    assert got == {"Zen-Mok": (5, "exact"), "mok": (6, "contains"), "": (None, None), "nothing": (None, None)}


def test_probability_metrics(spark):
    df = spark.createDataFrame([Row(p=0.75, y=1.0), Row(p=0.25, y=0.0), Row(p=0.75, y=0.0),
                                Row(p=0.25, y=0.0)])
    r = probability_metrics(df).first()
    assert (r.n, r.acc, r.brier, r.mean_to_rand) == (4, 0.75, 0.1875, 0.25)
