"""Model metrics, training, settings search and scoring on Spark MLlib.

Fits are distributed MLlib jobs over training tables. Fitted models stay in the
JVM; only one row of metrics per run or fit reaches Python.

Every forest is fitted with a bounded split-statistics buffer
(``maxMemoryInMB``): a task never holds more than that for one group of tree
nodes, so memory per task stays fixed however many trees are grown; more
trees only mean more passes.
"""

from __future__ import annotations

import json
import random
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchflow.functions.numbers import bucket
from matchflow.operators import cut_forests
from matchflow.operators.ranking import global_row_number

FEATURES_VECTOR = "features_vector"
STATS_MEMORY_MB = 8
# Session setting: how many forests of a search are fitted at the same time.
# By default as many as keep all cores busy.
PARALLEL_FITS_KEY = "spark.matchflow.parallelFits"

# A small training table is spread over a few tasks, a large one gets a task per so many rows.
ROWS_PER_TASK, SMALL_TASKS, SMALL_TASK_ROWS = 200_000, 8, 2_000

# The quick preset: 400 trees, square-root share of features per split, no
# bootstrap, at least 2 rows per leaf. MLlib's trees need a depth limit (30 at
# most); eight levels keep about the leaves that the other limits allow, and
# ``forest`` takes another ``maxDepth``.
FOREST_PRESET = {"numTrees": 400, "featureSubsetStrategy": "sqrt", "bootstrap": False,
                 "minInstancesPerNode": 2, "maxDepth": 8}


def probability_metrics(scored: DataFrame, p: str = "p", y: str = "y") -> DataFrame:
    """n, accuracy of p > 0.5, Brier score and mean distance of p from 0.5."""
    pc, yc = F.col(p), F.col(y)
    return scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(((pc > 0.5).cast("double") == yc).cast("double")).alias("acc"),
        F.avg(F.pow(pc - yc, 2)).alias("brier"),
        F.avg(F.abs(pc - 0.5)).alias("mean_to_rand"))


def zero_filled(c: Column) -> Column:
    """A feature as double with null and NaN read as 0.0."""
    return F.coalesce(F.nanvl(c.cast("double"), F.lit(None).cast("double")), F.lit(0.0))


def labelled(rows: DataFrame, features: list[str], label: Column) -> DataFrame:
    """Rows with a known label: features zero-filled and ``label`` as 0.0 / 1.0."""
    others = [c for c in rows.columns if c not in features]
    return (rows.where(label.isNotNull())
            .select(*others, *[zero_filled(F.col(c)).alias(c) for c in features],
                    label.cast("double").alias("label")))


class FittedModel:
    """A fitted pipeline that stays in the JVM.

    PySpark's own model classes make a Python object for each tree, which for a
    thousand trees takes longer than the fit.
    """

    def __init__(self, java_model):
        self._java = java_model

    def transform(self, rows: DataFrame) -> DataFrame:
        return DataFrame(self._java.transform(rows._jdf), rows.sparkSession)

    def save(self, path: str) -> None:
        self._java.write().save(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> FittedModel:
        return FittedModel(spark._jvm.org.apache.spark.ml.PipelineModel.load(path))


def spread(rows: DataFrame, key: list[str]) -> DataFrame:
    """Training rows hash-partitioned on ``key``, in a fixed order within each partition.

    MLlib fits every tree level with one task per partition. Their number follows
    from the rows alone, so a seeded fit gives the same model on any cluster.
    """
    n = rows.count()
    tasks = max(min(SMALL_TASKS, -(-n // SMALL_TASK_ROWS)), -(-n // ROWS_PER_TASK), 1)
    return rows.repartition(tasks, *[F.col(k) for k in key]).sortWithinPartitions(*rows.columns)


def fit(pipeline: Pipeline, rows: DataFrame, key: list[str]) -> FittedModel:
    """Fit ``pipeline`` on ``rows`` spread over tasks (see :func:`spread`).

    A tree fit reads its input several times (row count, split candidates,
    then its own cached copy), so the rows are cached for the length of the
    fit instead of recomputing the feature plan behind them each time.
    """
    kept = rows.cache()
    spread_rows = spread(kept, key).cache()
    try:
        return FittedModel(pipeline._to_java().fit(spread_rows._jdf))
    finally:
        spread_rows.unpersist()
        kept.unpersist()


def forest(features: list[str], seed: int, **params) -> Pipeline:
    settings = {**FOREST_PRESET, **params}
    rf = RandomForestClassifier(featuresCol=FEATURES_VECTOR, labelCol="label", seed=seed,
                                maxMemoryInMB=STATS_MEMORY_MB, **settings)
    return Pipeline(stages=[VectorAssembler(inputCols=features, outputCol=FEATURES_VECTOR), rf])


def boosted(features: list[str], seed: int, max_iter: int = 30, max_depth: int = 4) -> Pipeline:
    gbt = GBTClassifier(featuresCol=FEATURES_VECTOR, labelCol="label", seed=seed, maxIter=max_iter,
                        maxDepth=max_depth, maxMemoryInMB=STATS_MEMORY_MB)
    return Pipeline(stages=[VectorAssembler(inputCols=features, outputCol=FEATURES_VECTOR), gbt])


def score(model: FittedModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus p_win (probability of label 1.0), p_lose and the
    prediction 1.0 exactly when p_win > 0.5."""
    out = model.transform(rows)
    p = F.get(vector_to_array(F.col("probability")), 1)
    return out.select(*keep, p.alias("p_win"), (F.lit(1.0) - p).alias("p_lose"),
                      F.when(p > 0.5, F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"))


def shuffled_losses(model: FittedModel, rows: DataFrame, features: list[str], seed: int) -> DataFrame:
    """``acc_drop`` and ``brier_rise`` of ``model`` for each feature whose values are shuffled over ``rows``.

    The rows are put in a random order that follows from ``seed`` and their values, and each
    takes the shuffled feature from the next one. Every row is scored once per feature.
    """
    columns = [*features, "label"]
    drawn = [F.xxhash64(F.lit(int(seed)), *columns), *[F.col(c) for c in columns]]
    placed = global_row_number(rows.select(*columns), drawn, "place")
    n = placed.count()
    lent = placed.select((F.col("place") % n + 1).alias("place"), F.array(*features).alias("lent"))

    def scored(of: DataFrame, name: str, keep: list[str]) -> DataFrame:
        return score(model, of, keep).withColumnRenamed("p_win", name).drop("p_lose", "prediction")
    before = scored(placed.join(lent, "place"), "before", [*columns, "lent"])
    shuffled = before.withColumn("at", F.explode(F.sequence(F.lit(0), F.lit(len(features) - 1)))).withColumns(
        {f: F.when(F.col("at") == i, F.col("lent")[i]).otherwise(F.col(f)) for i, f in enumerate(features)})
    label = F.col("label")

    def right(p: str) -> Column:
        return ((F.col(p) > 0.5).cast("double") == label).cast("int")
    # Differences are taken row by row, so a feature without effect gives exactly 0.
    losses = scored(shuffled, "after", ["at", "label", "before"]).groupBy("at").agg(
        F.avg(right("before") - right("after")).alias("acc_drop"),
        F.avg(F.pow(F.col("after") - label, 2) - F.pow(F.col("before") - label, 2)).alias("brier_rise"))
    names = rows.sparkSession.createDataFrame(list(enumerate(features)), "at int, feature string")
    return names.join(losses, "at", "left").select("feature", "acc_drop", "brier_rise")


def split_column(key: Column, seed: int, test_percent: int = 20) -> Column:
    """'test' for about ``test_percent`` of the keys, else 'train'; a number splits as its text."""
    return F.when(bucket(seed, "split", key.cast("string")) < test_percent,
                  F.lit("test")).otherwise(F.lit("train"))


def fold_column(key: Column, seed: int, folds: int = 3) -> Column:
    """Fold number by key, so every row of a match (or pair) is in one fold."""
    return F.pmod(F.xxhash64(F.lit(int(seed)), F.lit("fold"), key), F.lit(folds)).cast("int")


# Tree counts tried by the search: ten evenly spaced values from 200 to 1000.
TREE_COUNTS = [int(200 + i * (1000 - 200) / 9) for i in range(10)]
# Depths standing in for leaf-count limits of 10 to 40 leaves.
DEPTHS = [3, 4, 5, 6]
MIN_ROWS_PER_LEAF = [1, 2, 4]
BOOTSTRAP = [True, False]


def search_space(n_features: int) -> list[dict]:
    """Every forest setting of the search grid, in a fixed order."""
    per_split = [str(n_features - 2), str(n_features - 4)]
    return [{"numTrees": t, "featureSubsetStrategy": f, "maxDepth": d, "minInstancesPerNode": m,
             "bootstrap": b}
            for t in TREE_COUNTS for f in per_split for d in DEPTHS for m in MIN_ROWS_PER_LEAF
            for b in BOOTSTRAP]


def draw_settings(n_features: int, runs: int, seed: int) -> list[dict]:
    """A seeded random subset of ``runs`` settings of the grid."""
    space = search_space(n_features)
    return random.Random(seed).sample(space, min(runs, len(space)))


def params_json(params: dict) -> str:
    return json.dumps(params, sort_keys=True)


SEARCH_SCHEMA = T.StructType([T.StructField("setting_id", T.IntegerType()),
                              T.StructField("params", T.StringType()),
                              T.StructField("cv_accuracy", T.DoubleType()),
                              T.StructField("best", T.BooleanType())])


FIT_SCHEMA = "setting_id int, fold int, accuracy double"


def _accuracies(rows: DataFrame, test: DataFrame, seed: int, settings: dict[int, dict]) -> dict[int, float]:
    """Accuracy on ``test`` of each of ``settings``, which differ in their trees and levels only.

    One forest of the most trees and levels serves all of them.
    """
    sizes = {i: (s["numTrees"], s["maxDepth"]) for i, s in settings.items()}
    trees, depth = (max(n) for n in zip(*sizes.values()))
    largest = next(iter(settings.values())) | {"numTrees": trees, "maxDepth": depth}
    estimator = RandomForestClassifier(featuresCol=FEATURES_VECTOR, labelCol="label", seed=seed,
                                       maxMemoryInMB=STATS_MEMORY_MB, **largest)
    return cut_forests.accuracies(estimator._to_java().fit(rows._jdf), test, FEATURES_VECTOR, sizes)


def random_search(rows: DataFrame, features: list[str], fold_col: str, runs: int, seed: int,
                  remembered: Callable[[str, Callable[[], DataFrame]], DataFrame],
                  folds: int = 3, parallelism: int | None = None) -> DataFrame:
    """Cross-validated accuracy of ``runs`` drawn settings on ``rows``.

    ``rows`` need ``label``, the features and an integer fold column below
    ``folds``; the caller gives folds by match or pair, so no key spans two.
    Settings that differ only in their number of trees or levels share one fit per fold.
    ``remembered(name, make)`` returns the stored table of that name and makes
    and stores it first if it is missing, so a search that was stopped
    goes on with the fits it lacks. Forests are fitted side by side, as many as
    ``parallelism`` or the session setting ``PARALLEL_FITS_KEY`` says.
    """
    spark = rows.sparkSession
    settings = draw_settings(len(features), runs, seed)
    alike: dict[str, dict[int, dict]] = {}
    for i, s in enumerate(settings):
        alike.setdefault(params_json(s | {"numTrees": 0, "maxDepth": 0}), {})[i] = s
    vectors = spread(VectorAssembler(inputCols=features, outputCol=FEATURES_VECTOR).transform(rows)
                     .select(FEATURES_VECTOR, "label", F.col(fold_col).alias("fold")), ["fold", FEATURES_VECTOR])
    # Rows of one partition keep one core busy, so small tables leave room for more fits at once.
    tasks = vectors.rdd.getNumPartitions()
    if parallelism is None:
        parallelism = int(spark.conf.get(PARALLEL_FITS_KEY, str(
            max(2, spark.sparkContext.defaultParallelism // tasks))))
    vectors = vectors.cache()

    def fitted(group: dict[int, dict], fold: int) -> list[tuple[int, int, float]]:
        def make() -> DataFrame:
            found = _accuracies(vectors.where(F.col("fold") != fold), vectors.where(F.col("fold") == fold),
                                seed, group)
            return spark.createDataFrame([(i, fold, a) for i, a in found.items()], FIT_SCHEMA).coalesce(1)
        name = "-".join(map(str, [fold, *group]))
        return [tuple(r) for r in remembered(name, make).collect()]

    # The largest forests start first, so that no long fit is left for the end.
    work = sorted(((g, k) for g in alike.values() for k in range(folds)),
                  key=lambda w: -max(s["numTrees"] * s["maxDepth"] for s in w[0].values()))
    try:
        with ThreadPoolExecutor(parallelism) as pool:
            done = [row for rows_ in pool.map(lambda w: fitted(*w), work) for row in rows_]
    finally:
        vectors.unpersist()
    # A fold without rows has no accuracy and doesn't count.
    by_setting = [[a for i, _, a in done if i == k and a is not None] for k in range(len(settings))]
    means = [sum(sorted(a)) / len(a) for a in by_setting]
    best = max(range(len(means)), key=lambda i: (means[i], -i))
    return spark.createDataFrame([(i, params_json(s), means[i], i == best)
                                  for i, s in enumerate(settings)], SEARCH_SCHEMA)
