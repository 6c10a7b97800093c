"""Training jobs: fit, search, refit, evaluate, log and persist one model per
game.

Training tables are written once per state of the input files and read back,
so the many passes of a search read compact Parquet instead of recomputing the
feature joins, and the lineage of every fit is short. Search results are stored
too: refitting or logging a run reuses the search of the same input, seed and
number of settings instead of repeating it. New input files lead to a new table
and a new search.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchflow.operators import model as M
from matchflow.plans.games import GAMES, SPECS, Tables, training_rows
from matchflow.sources import models, sinks

SEARCH_RUNS = {"csgo": 50, "dota": 50, "lol": 30}


TRAINING_INPUTS = {"csgo": ["contests", "player_lines"], "dota": ["contests", "player_lines", "squads"],
                   "lol": ["lol_averaged"]}


def _input_state(t: Tables, game: str) -> str:
    return sinks.fingerprint([t.raw(name) for name in TRAINING_INPUTS[game]])


def model_path(root: str, game: str) -> str:
    return f"{root}/models/{game}"


def training_table(spark: SparkSession, t: Tables, root: str, game: str, seed: int) -> DataFrame:
    """The game's labelled rows with split and fold columns, written once per input."""
    path = f"{root}/training/{game}-seed{seed}-{_input_state(t, game)}"
    return sinks.remembered(spark, path, lambda: training_rows(game, t, seed).select(
        "*", M.split_column(F.col("key"), seed).alias("split"),
        M.fold_column(F.col("key"), seed).alias("fold")))


def fit_preset(rows: DataFrame, features: list[str], seed: int) -> M.FittedModel:
    return M.fit(M.forest(features, seed), rows, ["key"])


def ensure_model(spark: SparkSession, t: Tables, root: str, game: str, seed: int) -> M.FittedModel:
    """The saved model of ``game``; a preset forest on all rows is fitted and
    saved first when none exists."""
    path = model_path(root, game)
    if not models.current(spark, path):
        rows = training_table(spark, t, root, game, seed)
        try:
            models.save_model(spark, fit_preset(rows, SPECS[game].features, seed), path, fitted_on=rows)
        except models.ModelExists:
            pass  # Another job saved its model meanwhile; the first stays.
    return models.load_model(spark, path)


def search(spark: SparkSession, t: Tables, root: str, game: str, seed: int,
           runs: int | None = None) -> DataFrame:
    """Cross-validated settings of the game's search over its 'train' rows.

    Every fit is stored when it ends, so a stopped search continues.
    """
    runs = runs or SEARCH_RUNS[game]
    path = f"{root}/search/{game}-seed{seed}-runs{runs}-{_input_state(t, game)}"

    def run() -> DataFrame:
        rows = training_table(spark, t, root, game, seed).where(F.col("split") == "train")
        return M.random_search(rows, SPECS[game].features, "fold", runs, seed,
                               lambda name, make: sinks.remembered(spark, f"{path}-fits/{name}", make))
    return sinks.remembered(spark, path, run)


def search_by_game(spark: SparkSession, t: Tables, root: str, seed: int,
                   runs: dict[str, int] | None = None) -> DataFrame:
    """The searches of all games in one table, with the game's name first."""
    runs = runs or SEARCH_RUNS
    found = [search(spark, t, root, game, seed, n).select(F.lit(game).alias("game"), "*")
             for game, n in runs.items()]
    return reduce(DataFrame.unionByName, found)


def best_params(search_rows: DataFrame) -> dict:
    best = search_rows.where(F.col("best")).select("params").first()
    return json.loads(best["params"])


def refit_on_all(spark: SparkSession, t: Tables, root: str, game: str, seed: int,
                 overwrite: bool = True) -> DataFrame:
    """Refit the best setting on train and test rows together and save it."""
    params = best_params(search(spark, t, root, game, seed))
    rows = training_table(spark, t, root, game, seed)
    fitted = M.fit(M.forest(SPECS[game].features, seed, **params), rows, ["key"])
    models.save_model(spark, fitted, model_path(root, game), overwrite, fitted_on=rows)
    scored = M.score(fitted, rows, ["label"])
    return scored.agg(F.count(F.lit(1)).alias("n_rows"),
                      F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("train_accuracy")
                      ).select(F.lit(game).alias("game"), F.lit(M.params_json(params)).alias("params"),
                               "n_rows", "train_accuracy")


RUN_SCHEMA = T.StructType([T.StructField("run_name", T.StringType()),
                           T.StructField("game", T.StringType()),
                           T.StructField("params", T.StringType()),
                           T.StructField("n_train", T.LongType()),
                           T.StructField("n_test", T.LongType()),
                           T.StructField("acc", T.DoubleType()),
                           T.StructField("brier", T.DoubleType()),
                           T.StructField("mean_to_rand", T.DoubleType())])


def runs_path(root: str) -> str:
    return f"{root}/runs"


def train_and_evaluate(spark: SparkSession, t: Tables, root: str, game: str, run_name: str,
                       seed: int) -> DataFrame:
    """Search on 'train' rows, fit the best setting on them, score 'test' rows,
    save the model and append the run to the runs table; return the run row.

    A run is known by its name and game. One that is in the table already has
    finished, so it isn't repeated and its row is returned as logged.
    """
    log = sinks.read_if_exists(spark, runs_path(root))
    if log is not None:
        own = log.where((F.col("run_name") == run_name) & (F.col("game") == game))
        if not own.isEmpty():
            return own
    rows = training_table(spark, t, root, game, seed)
    params = best_params(search(spark, t, root, game, seed))
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test")
    fitted = M.fit(M.forest(SPECS[game].features, seed, **params), train, ["key"])
    metrics = M.probability_metrics(M.score(fitted, test, ["label"]), "p_win", "label").first()
    counts = {r["split"]: r["n"] for r in rows.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    run = spark.createDataFrame([(run_name, game, M.params_json(params), int(counts.get("train", 0)),
                                  int(counts.get("test", 0)), metrics["acc"], metrics["brier"],
                                  metrics["mean_to_rand"])], RUN_SCHEMA)
    models.save_model(spark, fitted, model_path(root, game), overwrite=True, fitted_on=train)
    sinks.append_table(run, runs_path(root))
    return run


def saved_model_metrics(spark: SparkSession, t: Tables, root: str, seed: int) -> DataFrame:
    """How good each game's saved model is on the game's 'test' rows, and whether it knew them.

    ``majority_share`` is the share of the commoner outcome, which a useful model
    beats; ``unseen`` is false where the model was fitted on some of these rows.
    """
    found = []
    for game in GAMES:
        rows = training_table(spark, t, root, game, seed)
        test = rows.where(F.col("split") == "test")
        won = F.avg("label")
        size, share = test.agg(F.count("*"), F.greatest(won, 1 - won)).first()
        path = model_path(root, game)
        model, keys = models.load_model(spark, path), models.fitted_keys(spark, path)
        scores, unseen = (None, None, None), None
        if model is not None:
            m = M.probability_metrics(M.score(model, test, ["label"]), "p_win", "label").first()
            scores = m["acc"], m["brier"], m["mean_to_rand"]
            unseen = None if keys is None else test.join(keys, "key", "left_semi").isEmpty()
        found.append((game, size, share, *scores, unseen))
    return spark.createDataFrame(found, "game string, n_test long, majority_share double, acc double, "
                                        "brier double, mean_to_rand double, unseen boolean")


def feature_importance(spark: SparkSession, t: Tables, root: str, seed: int) -> DataFrame:
    """How much worse each game's saved model gets on 'test' rows when one feature is shuffled.

    One row per game and feature; null where no model is saved. A large loss means that the
    model relies on the feature, which may then leak the outcome.
    """
    found = []
    for game in GAMES:
        features = SPECS[game].features
        model = models.load_model(spark, model_path(root, game))
        if model is None:
            found.append(spark.createDataFrame([(game, f, None, None) for f in features], IMPORTANCE_COLUMNS))
            continue
        test = training_table(spark, t, root, game, seed).where(F.col("split") == "test")
        found.append(M.shuffled_losses(model, test, features, seed).select(F.lit(game).alias("game"), "*"))
    return reduce(DataFrame.unionByName, found)


IMPORTANCE_COLUMNS = "game string, feature string, acc_drop double, brier_rise double"


def holdout_scores(train: DataFrame, test: DataFrame, features: list[str], seed: int,
                   boosted: bool = False) -> DataFrame:
    """Fit on ``train`` and score ``test``: match_id, cold, label, p_win, prediction."""
    pipeline = M.boosted(features, seed) if boosted else M.forest(features, seed)
    fitted = M.fit(pipeline, train, ["match_id", "cold"])
    return M.score(fitted, test, ["match_id", "cold", "label"]).select(
        "match_id", "cold", "label", "p_win", "prediction")


def walk_forward(spark: SparkSession, rows: DataFrame, features: list[str], seed: int) -> DataFrame:
    """For every year but the first, how well a model of all earlier years predicts it.

    ``rows`` have ``key``, ``year``, ``label`` (0.0 or 1.0) and the features, and are
    read once per year, so they should be stored. One row of counts and metrics a
    year reaches the driver.
    """
    years = [r["year"] for r in rows.select("year").distinct().orderBy("year").collect()]
    found = []
    for year in years[1:]:
        earlier, own = rows.where(F.col("year") < year), rows.where(F.col("year") == year)
        # A model that never saw a won match knows one class only and gives no probability of it.
        scored = M.score(fit_preset(earlier, features, seed), own, ["label"]) \
            .withColumn("p_win", F.coalesce("p_win", F.lit(0.0)))
        won = F.avg("label")
        share = scored.agg(F.greatest(won, 1 - won)).first()[0]
        m = M.probability_metrics(scored, "p_win", "label").first()
        found.append((year, earlier.count(), m["n"], share, m["acc"], m["brier"], m["mean_to_rand"]))
    return spark.createDataFrame(found, "year int, n_train long, n_test long, majority_share double, "
                                        "acc double, brier double, mean_to_rand double")
