"""Models fitted on earlier years only."""

from __future__ import annotations

import os

from matchflow import entrypoints as E


def test_each_year_is_scored_by_a_model_of_earlier_years(spark, root):
    data_dir = os.path.join(root, "sf0.001")
    rows = E.walk_forward_accuracy(spark, data_dir).orderBy("year").collect()
    assert rows
    for before, after in zip(rows, rows[1:]):
        assert after["n_train"] == before["n_train"] + before["n_test"]
    assert rows[-1]["n_train"] + rows[-1]["n_test"] == E.prior_form_training_set(spark, data_dir).count()
    for r in rows:
        assert 0.5 <= r["majority_share"] <= 1 and 0 <= r["acc"] <= 1
        assert 0 <= r["brier"] <= 1 and 0 <= r["mean_to_rand"] <= 0.5
