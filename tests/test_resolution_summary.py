"""Counts of resolved offers against the jobs that resolve them one by one."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from matchflow import entrypoints as E


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_counts_agree_with_the_resolvers(spark, root, dataset):
    data_dir = os.path.join(root, dataset)
    offers = {r["snapshot_id"]: r for r in E.Inputs(spark, data_dir).distinct("offer_snapshots").collect()}
    rows = {(r["game"], r["bookmaker"]): r for r in E.offer_resolution_summary(spark, data_dir).collect()}
    assert {k: r["n_offers"] for k, r in rows.items()} == \
        Counter((o["game"], o["bookmaker"]) for o in offers.values())
    for r in rows.values():
        assert r["n_offers"] >= r["n_teams_found"] >= r["n_with_data"] >= r["n_scoreable"] >= 0

    known = {r["name"] for r in E.resolve_word_key_fallback(spark, data_dir).collect() if r["team_id"] is not None}
    found = Counter(o["bookmaker"] for o in offers.values()
                    if o["game"] == "dota" and {o["team1"], o["team2"]} <= known)
    assert {b: r["n_teams_found"] for (g, b), r in rows.items() if g == "dota" and r["n_teams_found"]} == found

    chosen = Counter(offers[r["offer_id"]]["bookmaker"] for r in E.pair_candidates(spark, data_dir).collect()
                     if r["chosen"])
    assert {b: r["n_with_data"] for (g, b), r in rows.items() if g == "csgo" and r["n_with_data"]} == chosen
