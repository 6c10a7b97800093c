"""Results that must hold on tables of many partitions, part files and failing parts."""

import glob

from pyspark.sql import functions as F

from matchflow import entrypoints as E
from matchflow.operators import csgo, history, model
from matchflow.sources import sinks
from matchflow.sources.tables import read_table


def test_ranks_have_no_gap_on_many_partitions(spark, tmp_path):
    teams = spark.range(300_000).select(
        F.col("id").alias("team_id"), F.pmod(F.xxhash64("id"), F.lit(500)).alias("games"),
        F.lit(1).cast("long").alias("wins"), F.lit(0.5).alias("winrate"))
    history.teams_by_games(teams).write.parquet(str(tmp_path / "ranks"))
    ranks = spark.read.parquet(str(tmp_path / "ranks"))
    assert ranks.agg(F.count("*"), F.countDistinct("rank"), F.min("rank"), F.max("rank"),
                     F.countDistinct("team_id")).first() == (300_000, 300_000, 1, 300_000, 300_000)
    top = ranks.orderBy("rank").limit(1000).collect()
    assert top == sorted(top, key=lambda r: (-r["games"], r["team_id"]))


def test_stream_reads_a_table_of_part_files(spark, root, tmp_path):
    pages = read_table(spark, f"{root}/sf0.001", "odds_pages")
    pages.repartition(3).write.parquet(str(tmp_path / "odds_pages.parquet"))
    streamed = E.stream_odds_history(spark, str(tmp_path))
    stored = E.capture_odds_history(spark, str(tmp_path))
    assert streamed.count() == stored.count() > 0
    assert streamed.exceptAll(stored.select(streamed.columns)).count() == 0


def test_pair_wins_are_null_when_no_outcome_is_known(spark):
    winrate = spark.createDataFrame([(1, 2, 3, 0.5)], "team_id long, wins long, games long, winrate double")
    met = spark.createDataFrame([(1, 2, None, 1)], "team_1_id long, team_2_id long, wins_ long, games_ long")
    known = history.team_or_pair_stats(winrate, met, 1, 2).first()
    never = history.team_or_pair_stats(winrate, met, 1, 3).first()
    assert (known["pair_games"], known["pair_wins"]) == (1, None)
    assert (never["pair_games"], never["pair_wins"]) == (0, 0)


def test_one_split_for_training_and_holdout(spark):
    matches = spark.range(500).withColumnRenamed("id", "match_id")
    by_text = model.split_column(F.col("match_id").cast("string"), 7)
    assert csgo.holdout_split(matches, 7).where(F.col("split") != by_text).count() == 0


def test_missing_report_cells_stay_a_space(spark, root):
    data_dir = f"{root}/sf0.001"
    expected = E.decision_report(spark, data_dir)
    path = E.output_root(spark, data_dir) + "/decision_report_csv"
    lines = "".join(open(f).read() for f in glob.glob(path.replace("file:", "") + "/part-*"))
    blank = sum(F.when(F.col(c).cast("string") == " ", 1).otherwise(0) for c in expected.columns)
    assert expected.agg(F.sum(blank)).first()[0] > 0
    assert ", ," in lines or ", \n" in lines


def test_first_published_folder_stays(spark, tmp_path):
    for name in ("one", "two"):
        spark.range(1).write.parquet(str(tmp_path / name))
    assert sinks.publish(spark, str(tmp_path / "one"), str(tmp_path / "model"))
    assert not sinks.publish(spark, str(tmp_path / "two"), str(tmp_path / "model"))
