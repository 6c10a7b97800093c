"""The nearest team by edit distance against comparing every name with every team."""

from __future__ import annotations

import os
import random
from functools import lru_cache

from pyspark.sql import functions as F

from matchflow import entrypoints
from matchflow.operators import resolve, similar


@lru_cache(maxsize=None)
def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def nearest(game, key, teams):
    own = [(edits(key, k), i) for g, k, i in teams if g == game and k]
    return min(own) if own and key else None


def test_nearest_team_equals_comparing_all(spark):
    """Made-up keys: near misses, unrelated, very short and long ones, ties, repeats and none at all."""
    draw = random.Random(4)
    teams = [("csgo", "".join(draw.choices("abcdeé ", k=draw.randint(1, 24))), i) for i in range(150)]
    teams += [("csgo", "red fox", 900), ("csgo", "red fix", 901), ("csgo", "red fix", 899), ("csgo", "", 1),
              ("lol", "𝔘nicode", 5), ("lol", None, 6)]
    names = [("csgo", "red fx"), ("csgo", ""), ("csgo", None), ("csgo", "q"), ("csgo", "z" * 70), ("csgo", "ab"),
             ("lol", "𝔙nicod"), ("lol", "none of these words"), ("dota", "red fox"), ("csgo", "red fx")]
    for _ in range(120):
        key = list(draw.choice(teams[:150])[1])
        for _ in range(draw.randint(0, 9)):
            key[draw.randrange(len(key) + 1):draw.randrange(len(key) + 1)] = draw.choice("abxé")
        names.append(("csgo", "".join(key)[:40]))
    found = similar.nearest_teams(spark.createDataFrame(names, "game string, key string"),
                                  spark.createDataFrame(teams, "game string, key string, team_id long"))
    rows = found.collect()
    expected = {(g, k): nearest(g, k, teams) for g, k in names if k is not None}
    assert {(r["game"], r["key"]): (r["distance"], r["team_id"]) for r in rows} \
        == {k: v for k, v in expected.items() if v}
    assert len(rows) == len({(r["game"], r["key"]) for r in rows})


def test_suggestions_for_all_unknown_names(spark, root):
    data_dir = os.path.join(root, "odd")
    rows = entrypoints.suggest_aliases(spark, data_dir).collect()
    inp = entrypoints.Inputs(spark, data_dir)
    keys = resolve.team_name_keys(inp.squads, inp.raw("name_aliases")).collect()
    teams = [(k["game"], k["clean_key"], k["team_id"]) for k in keys]
    normalized = {k["team_id"]: k["normalized"] for k in keys}
    snapshots = inp.distinct("offer_snapshots")
    assert rows and len(rows) == len({(r["game"], r["name"]) for r in rows})
    assert {r["game"] for r in rows} <= {"csgo", "dota", "lol"}
    for r in rows:
        best = nearest(r["game"], r["clean_key"], teams) or (None, None)
        assert (r["distance"], r["team_id"]) == best
        assert r["canonical"] == normalized.get(best[1])
    counted = {(r["game"], r["name"]): r["n_offers"] for r in rows[:5]}
    for (game, name), n in counted.items():
        assert snapshots.where((F.col("game") == game) & ((F.col("team1") == name) | (F.col("team2") == name))) \
            .count() == n
