"""Offers and odds: cleaning, title splitting, implied probabilities and the
act-or-pass decision, the text report, odds movement and the current-odds
table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchflow.functions.text import parse_decimal, team_a, team_b, title_id, title_text

# An offer is worth acting on when the bookmaker's implied probability and the
# model's differ by strictly more than this.
GAP_THRESHOLD = 0.2

DECISION_COLUMNS = ["offer_id", "game", "team1", "team2", "date", "status", "p_win", "p_lose",
                    "implied_prob", "gap", "decision"]


def snapshot_offers(snapshots: DataFrame) -> DataFrame:
    """One offer per distinct snapshot with team 1's odds read as a number."""
    return snapshots.select(F.col("snapshot_id").alias("offer_id"), "game", "team1", "team2",
                            F.col("datum").alias("date"),
                            parse_decimal("team_1_rate").alias("team_1_odds"))


def clean_offer_odds(snapshots: DataFrame) -> DataFrame:
    return snapshots.select("snapshot_id", parse_decimal("team_1_rate").alias("team_1_rate"),
                            parse_decimal("team_2_rate").alias("team_2_rate"))


def split_offer_title(snapshots: DataFrame) -> DataFrame:
    text = title_text("game_title")
    return snapshots.select("snapshot_id", text.alias("title_text"),
                            title_id("game_title").alias("title_id"),
                            team_a(text).alias("team_a"), team_b(text).alias("team_b"))


def odds_usable(odds: Column) -> Column:
    """Odds that can be turned into a probability: known and above 0."""
    return odds.isNotNull() & (odds > 0)


def decide(offers: DataFrame, threshold: float = GAP_THRESHOLD, also: tuple[str, ...] = ()) -> DataFrame:
    """Implied probability, gap and decision for rows with status 'ok'.

    Expects ``status``, ``p_win`` and ``team_1_odds``; the bookmaker's margin
    stays in the implied probability and team 2's odds are not used. Columns
    named in ``also`` are kept at the end.
    """
    ok = F.col("status") == "ok"
    implied = F.when(ok, F.lit(1.0) / F.col("team_1_odds"))
    gap = implied - F.col("p_win")
    return offers.select(
        "offer_id", "game", "team1", "team2", "date", "status", "p_win",
        (F.lit(1.0) - F.col("p_win")).alias("p_lose"), implied.alias("implied_prob"),
        gap.alias("gap"),
        F.when(ok, F.when(F.abs(gap) > threshold, F.lit("act")).otherwise(F.lit("pass")))
        .alias("decision"), *also)


def odds_gap_decision(offers: DataFrame, p_win: Column) -> DataFrame:
    """Decision for every offer against a given probability column."""
    rows = offers.withColumn("p_win", p_win).withColumn(
        "status", F.when(odds_usable(F.col("team_1_odds")), F.lit("ok")).otherwise(F.lit("bad_odds")))
    return decide(rows)


def _plain(c: Column, places: int = 3) -> Column:
    """Plain decimal text rounded to ``places``; never exponent notation."""
    return F.round(c, places).cast(f"decimal(38,{places})").cast("string")


def decision_report(decisions: DataFrame) -> DataFrame:
    """All columns as text, missing cells a single space, ordered by offer."""
    blank = F.lit(" ")
    texts = ["team1", "team2", "date", "status"]
    numbers = ["p_win", "implied_prob", "gap"]
    return decisions.select(
        "offer_id", *[F.coalesce(F.col(c), blank).alias(c) for c in texts],
        *[F.coalesce(_plain(F.col(c)), blank).alias(c) for c in numbers],
        F.coalesce(F.col("decision"), blank).alias("decision")).orderBy("offer_id")


def odds_movement(snapshots: DataFrame) -> DataFrame:
    """Opening, closing, lowest and highest team-1 odds and the number of
    changes per (bookmaker, game, title).

    Changes are counted inside each day first and then across day
    boundaries, so a title captured very often never needs its whole history
    sorted in one task.
    """
    keys = ["bookmaker", "game", "game_title"]
    titles = snapshots.select(*keys).distinct()
    readable = (snapshots.select(*keys, "snapshot_id", "captured_at",
                                 parse_decimal("team_1_rate").alias("rate"))
                .where(odds_usable(F.col("rate")))
                .withColumn("day", F.to_date("captured_at")))
    in_day = Window.partitionBy(*keys, "day").orderBy("captured_at", "snapshot_id")
    prev = F.lag("rate").over(in_day)
    steps = readable.withColumn("_chg", F.when(prev.isNotNull() & (prev != F.col("rate")), 1).otherwise(0))
    seq = F.struct("captured_at", "snapshot_id")
    opening_order = F.struct(F.col("captured_at"), (-F.col("snapshot_id")).alias("neg_id"))
    daily = steps.groupBy(*keys, "day").agg(
        F.sum("_chg").alias("changes"), F.min_by("rate", seq).alias("first_rate"),
        F.max_by("rate", seq).alias("last_rate"), F.min_by("rate", opening_order).alias("open_rate"),
        F.min("rate").alias("min_rate"), F.max("rate").alias("max_rate"))
    across = Window.partitionBy(*keys).orderBy("day")
    before = F.lag("last_rate").over(across)
    daily = daily.withColumn("_edge", F.when(before.isNotNull() & (before != F.col("first_rate")), 1).otherwise(0))
    summary = daily.groupBy(*keys).agg(
        F.min_by("open_rate", "day").alias("opening_rate"),
        F.max_by("last_rate", "day").alias("closing_rate"),
        F.min("min_rate").alias("min_rate"), F.max("max_rate").alias("max_rate"),
        (F.sum("changes") + F.sum("_edge")).cast("long").alias("n_changes"))
    return (titles.join(summary, keys, "left")
            .select(*keys, "opening_rate", "closing_rate", "min_rate", "max_rate",
                    F.coalesce("n_changes", F.lit(0)).cast("long").alias("n_changes")))


CURRENT_KEYS = ["bookmaker", "game", "game_title"]
CURRENT_COLUMNS = CURRENT_KEYS + ["snapshot_id", "captured_at", "team1", "team2", "team_1_rate",
                                  "team_2_rate", "datum", "first_seen", "n_snapshots"]


def latest_per_title(snapshots: DataFrame) -> DataFrame:
    """Current-odds rows of a batch of snapshots (each snapshot counted once)."""
    latest = F.struct("captured_at", "snapshot_id", "team1", "team2",
                      parse_decimal("team_1_rate").alias("team_1_rate"),
                      parse_decimal("team_2_rate").alias("team_2_rate"), "datum")
    agg = snapshots.groupBy(*CURRENT_KEYS).agg(
        F.max_by(latest, F.struct("captured_at", "snapshot_id")).alias("_l"),
        F.min("captured_at").alias("first_seen"),
        F.count_distinct("snapshot_id").alias("n_snapshots"))
    return agg.select(*CURRENT_KEYS, "_l.snapshot_id", "_l.captured_at", "_l.team1", "_l.team2",
                      "_l.team_1_rate", "_l.team_2_rate", "_l.datum", "first_seen", "n_snapshots")


def merge_current(current: DataFrame | None, batch_rows: DataFrame) -> DataFrame:
    """Combine current-odds rows: the later capture wins (ties to the larger
    snapshot id), first_seen is the earliest and counts add up.

    The combination is associative and commutative, so merging batches in any
    split and order gives the same table, provided each snapshot is counted
    in one batch only (see :func:`matchflow.sources.sinks` for the seen-id log).
    """
    both = batch_rows if current is None else current.unionByName(batch_rows)
    latest = F.struct("captured_at", "snapshot_id", "team1", "team2", "team_1_rate", "team_2_rate", "datum")
    agg = both.groupBy(*CURRENT_KEYS).agg(
        F.max_by(latest, F.struct("captured_at", "snapshot_id")).alias("_l"),
        F.min("first_seen").alias("first_seen"), F.sum("n_snapshots").cast("long").alias("n_snapshots"))
    return agg.select(*CURRENT_KEYS, "_l.snapshot_id", "_l.captured_at", "_l.team1", "_l.team2",
                      "_l.team_1_rate", "_l.team_2_rate", "_l.datum", "first_seen", "n_snapshots")
