"""Validation of raw scraped tables: clean rows out, bad rows quarantined
with a reason.

The checks are expressions and small per-key windows; nothing here needs
more than one shuffle per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchflow.functions.text import year_prefix

GAMES = ("csgo", "dota", "lol")


def split_contests(contests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean contests, quarantined rows) of raw contests.

    A row is bad when its game is unknown, its end text does not start with a
    four-digit year, or both winner flags are set and equal. A match id with
    differing rows is bad as a whole. Clean rows are distinct, one per match,
    with ``year`` added.
    """
    rows = contests.dropDuplicates()
    reason = (F.when(~F.coalesce(F.col("game").isin(*GAMES), F.lit(False)), F.lit("unknown_game"))
              .when(~F.coalesce(F.col("ended_text").rlike("^[0-9]{4}"), F.lit(False)),
                    F.lit("no_year_in_ended_text"))
              .when(F.col("t1_winner").isNotNull() & F.col("t2_winner").isNotNull()
                    & (F.col("t1_winner") == F.col("t2_winner")), F.lit("equal_winner_flags")))
    versions = F.count(F.lit(1)).over(Window.partitionBy("match_id"))
    checked = rows.withColumn("reason", reason).withColumn(
        "reason", F.when(versions > 1, F.lit("differing_copies")).otherwise(F.col("reason")))
    clean = (checked.where(F.col("reason").isNull()).drop("reason")
             .withColumn("year", year_prefix("ended_text")))
    bad = checked.where(F.col("reason").isNotNull())
    return clean, bad


def split_player_lines(lines: DataFrame, contests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean lines, orphans): distinct lines of known matches, and the rest.

    Lines are joined first: they then lie together by match, so equal ones are found
    without another shuffle.
    """
    ids = contests.select("match_id").distinct()
    clean = lines.join(ids, "match_id", "left_semi").dropDuplicates()
    orphans = (lines.join(ids, "match_id", "left_anti").dropDuplicates()
               .withColumn("reason", F.lit("unknown_match")))
    return clean, orphans


def split_series_results(results: DataFrame, contests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(known results, results whose match link is unknown)."""
    distinct_results = results.dropDuplicates()
    links = contests.select("match_link").distinct()
    known = distinct_results.join(links, "match_link", "left_semi")
    unknown = (distinct_results.join(links, "match_link", "left_anti")
               .withColumn("reason", F.lit("unknown_match_link")))
    return known, unknown
