"""Training tables, their splits and their columns on small hand-worked rows. All rows are made up."""

from datetime import datetime

import pytest

from matchflow.operators import csgo, dota, lol
from matchflow.operators import model as M
from matchflow.plans.games import csgo_training_set
from matchflow.sources.tables import SCHEMAS


def table(spark, name, rows):
    """Rows of an input table; columns that a row doesn't name are null."""
    columns = SCHEMAS[name].fieldNames()
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], SCHEMAS[name])


def contest(match_id, won, **more):
    ended = datetime(2023, 5, 1)
    return {"match_id": match_id, "game": "csgo", "series_link": "/series/1/bo3", "match_link": f"/matches/{match_id}/x",
            "t1_id": 1, "t2_id": 2, "t1_winner": won, "t2_winner": None if won is None else not won, "best_of": 3,
            "ended_text": "2023-05-01", "ended_at": ended, "loaded_at": ended} | more


def line(match_id, team_id, **more):
    return {"match_id": match_id, "team_id": team_id, "player": "p", "kills": 10, "deaths": 5, "assists": 2,
            "headshots": 4, "kd_diff": 5, "fk_diff": None, "rating1": 1.0, "rating2": None} | more


def test_csgo_training_table_of_raw_rows(spark):
    contests = [contest(i, i < 30) for i in range(40)] + [contest(50, None), contest(51, True, t2_winner=True),
                                                          contest(52, True, game="chess"), contest(0, True)]
    lines = [line(i, 1) for i in range(40)] + [line(i, 2, kills=5, rating2=2.0) for i in range(40)] + [line(99, 1)]
    out = csgo_training_set(table(spark, "contests", contests), table(spark, "player_lines", lines), seed=7)
    assert {(r["match_id"], r["reason"]) for r in out["bad_contests"].collect()} == {
        (51, "equal_winner_flags"), (52, "unknown_game")}
    assert [r["match_id"] for r in out["orphan_lines"].collect()] == [99]
    assert out["table"].columns == ["match_id", "cold", "t1_winner", *csgo.FEATURES]
    rows = out["table"].collect()
    kept = {r["match_id"] for r in csgo.sample_rows(spark.range(40).withColumnRenamed("id", "match_id"), 7).collect()}
    assert {(r["match_id"], r["cold"]) for r in rows} == {(i, c) for i in kept for c in (True, False)} and len(rows) == 2 * len(kept)
    for r in rows:
        assert r["t1_winner"] == (r["match_id"] < 30)
        assert (r["kddiffs_n"], r["fkdiff_n"], r["my_rate_n"], r["hs_rate_n"], r["page_rating_n"]) == (5, 0, 2.4, 0.4, 1)
        assert (r["my_rate_c"], r["hs_rate_c"], r["page_rating_c"]) == (1.4, 0.8, 2)
        # 41 valid matches, one of them without an outcome.
        assert (r["wins_n"], r["games_n"], r["wins_c"], r["games_c"]) == (30, 41, 10, 41)
        assert (r["wins_"], r["games_"]) == ((0, 0) if r["cold"] else (30, 41))


def test_assembled_features_are_ordered_and_without_ids(spark):
    columns = ["match_id", "team_1_id", "team_2_id", "cold", "t1_winner", *reversed(csgo.FEATURES)]
    values = [float(i) for i in range(19)]
    rows = [(1, 8, 9, False, True, *values), (2, 8, 9, True, None, *values),
            (3, 8, 9, True, False, None, float("nan"), *values[2:])]
    kinds = "match_id long, team_1_id long, team_2_id long, cold boolean, t1_winner boolean, " \
        + ", ".join(f"{c} double" for c in columns[5:])
    found = {r["match_id"]: (r["label"], r["features"])
             for r in csgo.assemble_features(spark.createDataFrame(rows, kinds)).collect()}
    assert found == {1: (1.0, values[::-1]), 3: (0.0, values[:1:-1] + [0.0, 0.0])}


def test_dota_pairs_split_whole_and_by_order(spark):
    rows = spark.range(10_000).selectExpr("id t1_id", "id % 7 t2_id")
    split = dota.pair_split(rows.union(rows), seed=7)
    found = {(r["t1_id"], r["t2_id"]): r for r in split.distinct().collect()}
    assert len(found) == 10_000 and found[12, 5]["pair_key"] == "12-5"
    assert abs(sum(r["split"] == "test" for r in found.values()) / 10_000 - 0.2) < 0.02
    assert dota.pair_split(rows, seed=8).exceptAll(dota.pair_split(rows, seed=7)).count() > 0


@pytest.fixture(scope="module")
def merged(spark):
    parsed = spark.createDataFrame(
        [("u1", "a", "b", True, "2.15 (55%)", 3.0, 7, 0.5), ("u1", "b", "a", None, None, None, 8, None),
         ("u2", None, "b", True, None, 1.0, 7, None), ("u3", "a", "b", True, None, 1.0, 7, 0.5)],
        "match_url string, name string, c_name string, main_team_won boolean, dragon_game string, kda double, "
        "team_id long, main_team_against_comp_winrate double")
    averaged = spark.createDataFrame(
        [("u1", "a", "b", True, 2.0, None, 0.25), ("u1", "b", "a", None, 1.0, float("nan"), None),
         ("u2", None, "b", True, 1.0, 1.0, 1.0)],
        "match_url string, name string, c_name string, main_team_won boolean, dragon_game double, kda double, avg double")
    return lol.merge_feature_versions(parsed, averaged)


def test_merged_versions_keep_both_columns_of_a_name(merged):
    found = {r["name"]: r.asDict() for r in merged.collect()}
    assert set(found) == {"a", "b"} and len(merged.columns) == len(set(merged.columns))
    assert found["a"] == {
        "match_url": "u1", "name": "a", "c_name_x": "b", "c_name_y": "b", "main_team_won_x": True,
        "main_team_won_y": True, "dragon_game_x": "2.15 (55%)", "dragon_game_y": 2.0, "kda_x": 3.0, "kda_y": 0.0,
        "team_id": 7, "main_team_against_comp_winrate_x": 0.5, "main_team_against_comp_winrate_y": 1.0, "avg": 0.25}
    assert (found["b"]["main_team_won_x"], found["b"]["kda_x"], found["b"]["kda_y"], found["b"]["avg"]) == (None, 0, 0, 0)


def test_extended_features_are_all_doubles_of_labelled_rows(merged):
    found = lol.lol_extended_set(merged)
    assert set(found.columns) == {"match_url", "name", "main_team_won_x", "dragon_game_y", "kda_x", "kda_y", "avg",
                                  "main_team_against_comp_winrate_x", "main_team_against_comp_winrate_y"}
    assert [r["name"] for r in found.collect()] == ["a"]


def test_columns_dropped_by_profile(spark):
    rows = spark.createDataFrame([], SCHEMAS["lol_matchups"])
    predict, main = (set(lol.drop_by_profile(rows, p).columns) for p in ("predict", "main"))
    assert {"team_id", "c_team_id", "kda", "main_team_won"} <= predict and {"match_url", "ffs", "kda"} <= main
    assert not predict & {"match_url", "ffs", "name", "c_name", "season", "region", "win_to_lose", "c_dragon_game"}
    assert not main & {"name", "c_name", "team_id", "c_team_id", "season", "region", "nashors_game"}
    assert {"name", "c_name"} <= set(lol.drop_by_profile(rows, "predict", keep_names=True).columns)
    with pytest.raises(ValueError):
        lol.drop_by_profile(rows, "other")


def test_boosted_trees_learn_what_single_features_hide(spark):
    """The label is whether x and y lie on the same side, which neither tells alone."""
    rows = spark.range(400).selectExpr("id key", "(id * 37 % 101) / 101 x", "(id * 53 % 103) / 103 y").selectExpr(
        "*", "double((x > 0.5) = (y > 0.5)) label")
    scored = M.score(M.fit(M.boosted(["x", "y"], 7, max_iter=5, max_depth=3), rows, ["key"]), rows, ["label"])
    assert M.probability_metrics(scored, "p_win", "label").first()["acc"] > 0.9
    assert scored.where("(prediction = 1) <> (p_win > 0.5) or abs(p_win + p_lose - 1) > 1e-9").count() == 0
