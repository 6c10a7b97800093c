"""What became of past offers: the contests they were for, what was known when they were
captured, and whether the teams' records add anything to the bookmakers' odds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchflow.functions.numbers import count_true
from matchflow.functions.text import parse_decimal, strip_noise
from matchflow.operators import model as M
from matchflow.operators.ranking import global_row_number
from matchflow.operators.resolve import apply_aliases, team_name_keys

# A contest settles an offer if it ended within so many hours after the capture.
HOURS = 72

ODDS = ["implied_n", "implied_c"]
RECORD = ["wins_n", "games_n", "wins_c", "games_c", "wins_", "games_"]
# Feature sets compared with each other; all are fitted with the same settings.
COMPARED = {"odds": ODDS, "record": RECORD, "both": ODDS + RECORD}
COMPARED_FOREST = {"numTrees": 200, "maxDepth": 5, "minInstancesPerNode": 5}


def _period(moment: Column) -> Column:
    """Number of the ``HOURS`` long period that ``moment`` lies in."""
    return F.floor(F.unix_seconds(moment.cast("timestamp")) / (HOURS * 3600))


def _series_wins(contests: DataFrame) -> DataFrame:
    """Contests of each series that each team won, by its own winner flag."""
    winners = F.array_distinct(F.array(F.when(F.col("t1_winner"), F.col("t1_id")),
                                       F.when(F.col("t2_winner"), F.col("t2_id"))))
    return contests.select("series_link", F.explode(winners).alias("team_id")).where("team_id is not null") \
        .groupBy("series_link", "team_id").agg(F.count("*").alias("wins"))


def settle_offers(offers: DataFrame, contests: DataFrame, squads: DataFrame, aliases: DataFrame) -> DataFrame:
    """The series that each offer was for, by its team names and the time alone.

    An offer fits a contest between teams with its two names, in either order, that ended at
    most ``HOURS`` after the capture; the earliest such contest counts. Both sides meet on the
    pair of names and a period of time, so a pair that meets often makes no large group. One
    row per offer; without a contest its series, teams and wins are null.
    """
    keys = team_name_keys(squads, aliases).where("clean_key <> ''").select("team_id", "game", "clean_key")
    played = contests.where("t1_id <> t2_id")
    for side in ("1", "2"):
        played = played.join(keys.select(F.col("team_id").alias(f"t{side}_id"), "game",
                                         F.col("clean_key").alias(f"key{side}")), [f"t{side}_id", "game"])
        offers = apply_aliases(offers.withColumn("name" + side, strip_noise("team" + side)), aliases, "name" + side)
    played = played.select(
        "game", F.least("key1", "key2").alias("low"), F.greatest("key1", "key2").alias("high"), "key1",
        _period(F.col("ended_at")).alias("period"), "ended_at", "match_id", "series_link", "t1_id", "t2_id")
    now = _period(F.col("captured_at"))
    asked = offers.select("offer_id", "game", "captured_at", "name1", F.least("name1", "name2").alias("low"),
                          F.greatest("name1", "name2").alias("high"), F.explode(F.array(now, now + 1)).alias("period"))
    in_time = (F.col("ended_at") > F.col("captured_at")) \
        & (F.col("ended_at") <= F.col("captured_at") + F.expr(f"interval {HOURS} hours"))
    own_order = F.col("key1") == F.col("name1")
    first = F.min(F.struct("ended_at", "match_id", "series_link",
                           F.when(own_order, F.col("t1_id")).otherwise(F.col("t2_id")).alias("team1_id"),
                           F.when(own_order, F.col("t2_id")).otherwise(F.col("t1_id")).alias("team2_id")))
    found = asked.join(played, ["game", "low", "high", "period"]).where(in_time) \
        .groupBy("offer_id").agg(first.alias("found")).select("offer_id", "found.*")
    wins = _series_wins(contests)
    for side in ("1", "2"):
        found = found.join(wins.select("series_link", F.col("team_id").alias(f"team{side}_id"),
                                       F.col("wins").alias(f"team{side}_wins")),
                           ["series_link", f"team{side}_id"], "left").fillna(0, [f"team{side}_wins"])
    return offers.select("offer_id").join(found, "offer_id", "left").select(
        "offer_id", "series_link", "team1_id", "team2_id", "team1_wins", "team2_wins")


def records_at(events: DataFrame, asked: DataFrame) -> DataFrame:
    """``asked`` with the ``games`` and ``wins`` of its key in ``events`` strictly before ``at``.

    Both have ``at`` and the key columns ``pair``, ``a`` and ``b``. Running totals are taken
    over days, then within a day, so no task sorts the whole history of a busy team.
    """
    key = ["pair", "a", "b"]
    counted = events.groupBy(*key, "at").agg(F.count("*").alias("games"), count_true(F.col("won")).alias("wins"))
    # At the same moment requests come first, so that they don't see its events.
    rows = asked.withColumns({"later": F.lit(0), "games": F.lit(0), "wins": F.lit(0)}).unionByName(
        counted.withColumn("later", F.lit(1)), allowMissingColumns=True).withColumn("day", F.to_date("at"))
    earlier = Window.partitionBy(*key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(*key, "day").agg(F.sum("games").alias("games"), F.sum("wins").alias("wins")).select(
        *key, "day", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias("old_" + c) for c in ("games", "wins")])
    today = Window.partitionBy(*key, "day").orderBy("at", "later").rowsBetween(Window.unboundedPreceding, 0)
    running = rows.select(*asked.columns, "later", "day", *[F.sum(c).over(today).alias(c) for c in ("games", "wins")])
    return running.where("later = 0").join(days, [*key, "day"]).select(
        *asked.columns, *[(F.col(c) + F.col("old_" + c)).alias(c) for c in ("games", "wins")])


def _entries(moment: str, flags: dict[str, Column]) -> Column:
    """A record key for either team and for their ordered pair, with further columns by role."""
    teams = {"n": (False, F.col("t1_id"), F.lit(0)), "c": (False, F.col("t2_id"), F.lit(0)),
             "": (True, F.col("t1_id"), F.col("t2_id"))}
    return F.inline(F.array(*[F.struct(
        F.lit(pair).alias("pair"), a.alias("a"), b.cast("long").alias("b"), F.col(moment).alias("at"),
        F.lit(role).alias("role"), flags[role].alias("won")) for role, (pair, a, b) in teams.items()]))


def odds_training_rows(offers: DataFrame, contests: DataFrame) -> DataFrame:
    """One row per offer on a decided contest: the odds and both teams' records at the capture.

    A contest counts as known from the moment it was loaded. The offer's own contest never counts.
    ``ended_at`` tells when the outcome was there.
    """
    flags = {"n": F.col("t1_winner"), "c": F.col("t2_winner"), "": F.col("t1_winner")}
    events = contests.select(_entries("loaded_at", flags)).where("a is not null and b is not null").drop("role")
    decided = contests.where("t2_id is not null and t1_winner is not null").select(
        "match_id", "t1_id", "t2_id", "t1_winner", "t2_winner", "loaded_at", "ended_at")
    rows = offers.join(decided, "match_id")
    asked = rows.select("offer_id", _entries("captured_at", flags)).drop("won")
    found = records_at(events, asked).groupBy("offer_id").agg(*[
        F.max(F.when(F.col("role") == role, F.col(c))).alias(f"{c}_{role}")
        for role in flags for c in ("games", "wins")])
    known, alone = F.col("loaded_at") < F.col("captured_at"), F.col("t1_id") == F.col("t2_id")

    def flag(c: Column) -> Column:
        return F.coalesce(c, F.lit(False)).cast("long")
    both = flag(F.col("t1_winner")) + flag(F.col("t2_winner"))
    own = {"games_n": 1 + alone.cast("long"), "games_c": 1 + alone.cast("long"), "games_": F.lit(1),
           "wins_n": F.when(alone, both).otherwise(flag(F.col("t1_winner"))),
           "wins_c": F.when(alone, both).otherwise(flag(F.col("t2_winner"))), "wins_": flag(F.col("t1_winner"))}
    odds = {c: parse_decimal(rate) for c, rate in zip(ODDS, ("team_1_rate", "team_2_rate"))}
    return rows.join(found, "offer_id").select(
        "offer_id", "game", "match_id", "captured_at", "t1_winner",
        *[(F.col(c) - F.when(known, own[c]).otherwise(0)).cast("long").alias(c) for c in RECORD],
        *[F.when(o > 0, 1 / o).alias(c) for c, o in odds.items()], "ended_at")


def model_against_odds(rows: DataFrame, games: tuple[str, ...], seed: int) -> DataFrame:
    """Per game, how well models of the odds, of the teams' records and of both predict later offers.

    ``rows`` are those of :func:`odds_training_rows` and are read many times, so they should be
    stored. Models learn from contests that ended before the last fifth of the offers was
    captured. If 'both' is no better than 'odds', the bookmakers know the records already.
    """
    rows = rows.where("implied_n is not null and implied_c is not null").withColumn(
        "label", F.col("t1_winner").cast("double"))
    found = []
    for game in games:
        own = rows.where(F.col("game") == game)
        at = -(-4 * own.count() // 5)
        ranked = global_row_number(own.select("captured_at", "offer_id"), [F.col("captured_at"), F.col("offer_id")])
        cutoff = ranked.where(F.col("rank") == at).select(F.col("captured_at").alias("cutoff"))
        dated = own.join(F.broadcast(cutoff)).withColumn("early", F.col("ended_at") < F.col("cutoff"))
        train, test = dated.where("early"), dated.where("not early and captured_at >= cutoff")
        n_train, outcomes = train.agg(F.count("*"), F.count_distinct("label")).first()
        n_test, bookmaker = test.agg(F.count("*"), F.avg(F.pow(F.col("implied_n") - F.col("label"), 2))).first()
        for name, features in COMPARED.items():
            acc = brier = None
            if n_test and outcomes == 2:
                model = M.fit(M.forest(features, seed, **COMPARED_FOREST),
                              train.select("offer_id", "label", *features), ["offer_id"])
                metrics = M.probability_metrics(M.score(model, test, ["label"]), "p_win", "label").first()
                acc, brier = metrics["acc"], metrics["brier"]
            found.append((game, name, n_train, n_test, acc, brier, bookmaker))
    return rows.sparkSession.createDataFrame(found, "game string, features string, n_train long, n_test long, "
                                                    "acc double, brier double, bookmaker_brier double")
