"""Splits, samples, fits and saved models."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from matchflow import entrypoints
from matchflow.operators import csgo
from matchflow.operators import model as M
from matchflow.plans import training
from matchflow.sources import sinks


def test_split_and_sample_keep_matches_whole(spark, root):
    data_dir = os.path.join(root, "sf0.01")
    split = entrypoints.holdout_split(spark, data_dir)
    per_match = split.groupBy("match_id").agg(F.countDistinct("split").alias("n"))
    assert per_match.where("n > 1").count() == 0
    sampled = entrypoints.sample_rows(spark, data_dir)
    sizes = sampled.groupBy("match_id").count().where("count != 2").count()
    assert sizes == 0
    again = entrypoints.sample_rows(spark, data_dir)
    assert sampled.select("match_id").exceptAll(again.select("match_id")).count() == 0


def test_forest_beats_majority_and_reloads(spark, root):
    data_dir = os.path.join(root, "sf0.01")
    train, test = entrypoints._scored_split(spark, data_dir, 7)
    scored = training.holdout_scores(train, test, csgo.FEATURES, 7)
    r = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("acc"),
                   F.avg("label").alias("share"), F.min("p_win").alias("lo"), F.max("p_win").alias("hi")).first()
    assert r.acc >= max(r.share, 1 - r.share)
    assert 0.0 <= r.lo and r.hi <= 1.0


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up labelled rows: x tells the label most of the time, y nothing."""
    draw = random.Random(1)
    made = [(str(i), draw.random(), draw.random(), i % 3) for i in range(300)]
    return spark.createDataFrame([(k, x, y, float(x + draw.gauss(0, .15) > .5), f) for k, x, y, f in made],
                                 "key string, x double, y double, label double, fold int")


def probabilities(model, rows):
    return {r["key"]: r["p_win"] for r in M.score(model, rows, ["key"]).collect()}


def test_a_fit_does_not_depend_on_partitions(rows):
    forest = M.forest(["x", "y"], 7, numTrees=20, maxDepth=4)
    assert probabilities(M.fit(forest, rows, ["key"]), rows) \
        == probabilities(M.fit(forest, rows.repartition(5, "y"), ["key"]), rows)


def test_a_stopped_search_continues(spark, rows, tmp_path, monkeypatch):
    monkeypatch.setattr(M, "TREE_COUNTS", [3, 8, 20])
    monkeypatch.setattr(M, "search_space", lambda n: [
        {"numTrees": t, "featureSubsetStrategy": "1", "maxDepth": d, "minInstancesPerNode": 1, "bootstrap": True}
        for t in (3, 8, 20) for d in (1, 4)])
    made = []

    def remembered(name, make, stop_after=99):
        if len(made) >= stop_after:
            raise InterruptedError
        def counted():
            made.append(name)
            return make()
        return sinks.remembered(spark, f"{tmp_path}/{name}", counted)

    with pytest.raises(InterruptedError):
        M.random_search(rows, ["x", "y"], "fold", 6, 7, lambda *a: remembered(*a, stop_after=2), parallelism=1)
    assert len(made) == 2
    found = M.random_search(rows, ["x", "y"], "fold", 6, 7, remembered).orderBy("setting_id").collect()
    assert len(made) == len(set(made)) == 3  # one for each fold; depths and tree counts share it
    assert [r["setting_id"] for r in found] == list(range(6))
    assert len({r["params"] for r in found}) == 6
    best = max(found, key=lambda r: (r["cv_accuracy"], -r["setting_id"]))
    assert [r["setting_id"] for r in found if r["best"]] == [best["setting_id"]]
    assert 0.7 < best["cv_accuracy"] <= 1
    again = M.random_search(rows, ["x", "y"], "fold", 6, 7, remembered).orderBy("setting_id").collect()
    assert again == found and len(made) == 3


def test_first_trees_score_like_the_forest_they_are(rows):
    """The shared fit's accuracy for all its trees is that of the forest itself."""
    setting = {"numTrees": 7, "featureSubsetStrategy": "1", "maxDepth": 3, "minInstancesPerNode": 1, "bootstrap": True}
    assembled = VectorAssembler(inputCols=["x", "y"], outputCol=M.FEATURES_VECTOR).transform(rows)
    shared = M._accuracies(assembled, assembled, 7, {0: setting | {"numTrees": 2}, 1: setting})
    own = M.FittedModel(M.forest(["x", "y"], 7, **setting)._to_java().fit(rows._jdf))
    right = F.avg((F.col("prediction") == F.col("label")).cast("double"))
    assert shared[1] == own.transform(rows).agg(right).first()[0]
    assert 0.5 < shared[0] <= 1


def test_cut_trees_are_those_of_a_shallower_fit(rows):
    """Without random draws a forest cut to fewer levels is the forest fitted with as many."""
    setting = {"numTrees": 2, "featureSubsetStrategy": "all", "minInstancesPerNode": 3, "bootstrap": False}
    assembled = VectorAssembler(inputCols=["x", "y"], outputCol=M.FEATURES_VECTOR).transform(rows)
    shared = M._accuracies(assembled, assembled, 7, {d: setting | {"maxDepth": d} for d in range(1, 7)})
    for depth, accuracy in shared.items():
        alone = M._accuracies(assembled, assembled, 7, {0: setting | {"maxDepth": depth}})
        own = M.FittedModel(M.forest(["x", "y"], 7, **setting, maxDepth=depth)._to_java().fit(rows._jdf))
        right = F.avg((F.col("prediction") == F.col("label")).cast("double"))
        assert accuracy == alone[0] == own.transform(rows).agg(right).first()[0]
    assert M._accuracies(assembled, assembled.where("false"), 7, {0: setting | {"maxDepth": 1}}) == {0: None}


def test_train_log_and_measure(spark, tmp_path, monkeypatch):
    """A whole small training run for csgo on made-up matches, then the metrics of what it saved."""
    draw = random.Random(2)
    made = [(str(i), *[draw.random() for _ in csgo.FEATURES]) for i in range(400)]
    columns = ["key", *csgo.FEATURES]
    table = spark.createDataFrame(made, columns).withColumn(
        "label", (F.col(csgo.FEATURES[0]) > 0.4).cast("double"))
    monkeypatch.setattr(training, "training_rows", lambda game, t, seed: table)
    monkeypatch.setattr(training, "_input_state", lambda t, game: "made-up")
    monkeypatch.setattr(training, "SEARCH_RUNS", {"csgo": 2})
    monkeypatch.setattr(M, "TREE_COUNTS", [5, 9])
    root = str(tmp_path)
    run = training.train_and_evaluate(spark, None, root, "csgo", "first", 7).collect()
    assert run == training.train_and_evaluate(spark, None, root, "csgo", "first", 7).collect()
    assert run[0]["n_train"] + run[0]["n_test"] == 400 and run[0]["acc"] > 0.6
    saved = {r["game"]: r for r in training.saved_model_metrics(spark, None, root, 7).collect()}
    assert saved["csgo"]["unseen"] and saved["csgo"]["n_test"] == run[0]["n_test"]
    assert (saved["csgo"]["acc"], saved["csgo"]["brier"]) == (run[0]["acc"], run[0]["brier"])
    assert saved["lol"]["acc"] is None and saved["lol"]["unseen"] is None
    refit = training.refit_on_all(spark, None, root, "csgo", 7).first()
    assert refit["n_rows"] == 400 and refit["params"] == run[0]["params"]
    assert not training.saved_model_metrics(spark, None, root, 7).where("game = 'csgo'").first()["unseen"]
    assert spark.read.parquet(training.runs_path(root)).count() == 1


def test_search_space_and_draws():
    space = M.search_space(19)
    assert len(space) == 480 and M.TREE_COUNTS[0] == 200 and M.TREE_COUNTS[-1] == 1000
    assert M.draw_settings(19, 50, 7) == M.draw_settings(19, 50, 7)
    assert len({M.params_json(s) for s in M.draw_settings(19, 50, 7)}) == 50
