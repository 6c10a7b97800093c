"""Streams equal batch runs, also across restarts; merges and rankings do not
depend on how the input is split."""

from __future__ import annotations

import os
import random
import tempfile
from datetime import datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from matchflow.operators import odds
from matchflow.sources import current_odds


def fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="matchflow-test-")


def snapshot_rows(n: int, seed: int) -> pd.DataFrame:
    """Made-up snapshots: few titles, many captures each, some out of order,
    unreadable odds and exact repeats."""
    rnd = random.Random(seed)
    base = datetime(2024, 10, 1)
    rows = []
    for i in range(n):
        title = f"T{rnd.randint(0, 4)} - U"
        rate = rnd.choice(["1.5", "1.5", "1.7", "2", "NaN", "1,9", "", "0"])
        when = base + timedelta(hours=rnd.randint(0, 96))
        rows.append((i, when, rnd.choice(["b1", "b2"]), "csgo", "cup", title, None, "T", "U", rate,
                     "2.0", None, None))
    rows += rows[:5]
    return pd.DataFrame(rows, columns=["snapshot_id", "captured_at", "bookmaker", "game", "tournament",
                                       "game_title", "game_id", "team1", "team2", "team_1_rate",
                                       "team_2_rate", "datum", "my_bid_status"])


SNAP_SCHEMA = ("snapshot_id long, captured_at timestamp_ntz, bookmaker string, game string, "
               "tournament string, game_title string, game_id string, team1 string, team2 string, "
               "team_1_rate string, team_2_rate string, datum string, my_bid_status string")


def test_current_odds_independent_of_batches(spark):
    snaps = spark.createDataFrame(snapshot_rows(300, 1), SNAP_SCHEMA)
    whole = current_odds.merge_batch(spark, fresh_dir(), snaps)
    root = fresh_dir()
    parts = [snaps.where(F.col("snapshot_id") % 3 == k) for k in (2, 0, 1)]
    for p in parts + [parts[0]]:       # one batch is delivered twice
        split = current_odds.merge_batch(spark, root, p)
    assert split.exceptAll(whole).count() == 0 and whole.exceptAll(split).count() == 0
    assert whole.agg(F.sum("n_snapshots")).first()[0] == 300


def test_a_merge_rewrites_only_parts_with_new_snapshots(spark, monkeypatch):
    snaps = spark.createDataFrame(snapshot_rows(300, 1), SNAP_SCHEMA)
    root = fresh_dir()
    assert current_odds.merge_batch(spark, root, snaps.where("false")).count() == 0
    before = current_odds.merge_batch(spark, root, snaps)
    files, rows = set(before.inputFiles()), before.count()
    again = current_odds.merge_batch(spark, root, snaps.where("snapshot_id % 2 = 0"))
    assert set(again.inputFiles()) == files
    new = snaps.limit(1).withColumn("snapshot_id", F.lit(10_000).cast("long")).withColumn("game_title", F.lit("new"))
    # A merge that stops before its end changes nothing and is redone by the next one.
    with monkeypatch.context() as stopped:
        stopped.setattr(current_odds.sinks, "write_version", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            current_odds.merge_batch(spark, root, new)
    assert set(current_odds.read_current(spark, root).inputFiles()) == files
    after = current_odds.merge_batch(spark, root, new)
    assert after.count() == rows + 1 and after.agg(F.sum("n_snapshots")).first()[0] == 301
    assert len(files - set(after.inputFiles())) <= 1 and len(set(after.inputFiles()) - files) == 1


def test_odds_movement_matches_brute_force(spark):
    pdf = snapshot_rows(400, 2)
    got = {(r.bookmaker, r.game_title): (r.opening_rate, r.closing_rate, r.min_rate, r.max_rate, r.n_changes)
           for r in odds.odds_movement(spark.createDataFrame(pdf, SNAP_SCHEMA).dropDuplicates()).collect()}
    want = {}
    clean = pdf.drop_duplicates()
    for (book, title), g in clean.groupby(["bookmaker", "game_title"]):
        def rate(t):
            try:
                v = float(t)
            except ValueError:
                return None
            return v if t.strip() and "," not in t and v == v and v > 0 else None
        g = g.assign(r=g.team_1_rate.map(rate)).dropna(subset=["r"])
        g = g.sort_values(["captured_at", "snapshot_id"])
        if g.empty:
            want[(book, title)] = (None, None, None, None, 0)
            continue
        opening = g.sort_values(["captured_at", "snapshot_id"], ascending=[True, False]).r.iloc[0]
        rs = list(g.r)
        changes = sum(1 for a, b in zip(rs, rs[1:]) if a != b)
        want[(book, title)] = (opening, rs[-1], min(rs), max(rs), changes)
    assert got == want
