"""Team strengths against a direct solution, shuffled features, and odds against records. All rows are made up."""

import math
import random
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest

from matchflow.operators import model as M
from matchflow.plans import settled

FLAGS = "game string, t1_id long, t2_id long, t1_winner boolean"


def solved(matches):
    """Logarithms of the strengths by Newton's method on the whole matrix."""
    teams = sorted({t for a, b, _ in matches for t in (a, b)})
    place = {t: i for i, t in enumerate(teams)}
    theta = np.zeros(len(teams))
    for _ in range(50):
        slope, bend = -theta, -np.eye(len(teams))
        for a, b, won in matches:
            i, j = place[a], place[b]
            p = 1 / (1 + math.exp(theta[j] - theta[i]))
            slope[[i, j]] += won - p, p - won
            bend[[i, j, i, j], [i, j, j, i]] += p * (1 - p) * np.array([-1, -1, 1, 1])
        theta = theta - np.linalg.solve(bend, slope)
    return dict(zip(teams, theta))


def test_only_used_features_lose_when_shuffled(spark):
    draw = random.Random(3)
    made = [(float(x > 0.5), x, draw.random(), 4.0) for x in (draw.random() for _ in range(300))]
    rows = spark.createDataFrame(made, "label double, told double, noise double, same double")
    model = M.fit(M.forest(["told", "same"], 7, numTrees=9, maxDepth=3), rows, ["told"])
    features = ["told", "noise", "same"]
    found = {r["feature"]: (r["acc_drop"], r["brier_rise"])
             for r in M.shuffled_losses(model, rows, features, 7).collect()}
    assert found["noise"] == found["same"] == (0, 0)
    assert 0.3 < found["told"][0] < 0.7 and found["told"][1] > 0.2
    again = M.shuffled_losses(model, rows.repartition(5, "noise"), features, 7).collect()
    assert {r["feature"]: r["acc_drop"] for r in again} == {f: a for f, (a, _) in found.items()}


def test_records_that_the_odds_already_hold_add_nothing(spark):
    """Odds tell the outcome exactly in one game; the other has no offers at all."""
    start, draw, rows = datetime(2024, 1, 1), random.Random(5), []
    for i in range(100):
        won, at = draw.random() < 0.5, start + timedelta(hours=i)
        rows.append((i, "csgo", at, at + timedelta(minutes=30), won, *[draw.randrange(9) for _ in settled.RECORD],
                     0.8 if won else 0.2, 0.2 if won else 0.8))
    table = spark.createDataFrame(rows, "offer_id long, game string, captured_at timestamp_ntz, ended_at timestamp_ntz, "
                                  "t1_winner boolean, " + ", ".join(f"{c} long" for c in settled.RECORD)
                                  + ", implied_n double, implied_c double")
    found = {(r["game"], r["features"]): r for r in settled.model_against_odds(table, ("csgo", "lol"), 7).collect()}
    assert len(found) == 6
    odds = found["csgo", "odds"]
    assert (odds["n_train"], odds["n_test"], odds["acc"]) == (79, 21, 1)
    assert odds["bookmaker_brier"] == pytest.approx(0.04)
    assert found["csgo", "record"]["brier"] > odds["brier"]
    assert found["lol", "both"][2:] == (0, 0, None, None, None)
