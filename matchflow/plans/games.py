"""Per-game plans: each game's training table and, for captured offers, the
resolved teams, the matchup features and the resolution status.

The three games share every operator; they differ in feature columns, label,
split key and how offer names are resolved to teams:

* csgo: clean-name lookup, candidate pairs tried in order, cold-start rows
* dota: word-key lookup with contains fallback, each team's latest yearly profile
* lol: substring lookup, per-name averaged profiles
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.operators import csgo, dota, history, lol, odds, resolve
from matchflow.operators.model import zero_filled
from matchflow.session import ensure_checkpoint_dir
from matchflow.sources.loaders import split_contests, split_player_lines

GAMES = ("csgo", "dota", "lol")


@dataclass(frozen=True)
class GameSpec:
    name: str
    features: list[str]
    label: str
    split_key: str


SPECS = {
    "csgo": GameSpec("csgo", csgo.FEATURES, "t1_winner", "match_id"),
    "dota": GameSpec("dota", dota.DOTA_FEATURES, "win", "pair_key"),
    "lol": GameSpec("lol", lol.FEATURES, "main_team_won", "match_url"),
}


class Tables:
    """The input tables of one dataset (distinct rows), as DataFrames."""

    def __init__(self, read_distinct, read_raw):
        self._distinct, self._raw = read_distinct, read_raw

    def distinct(self, name: str) -> DataFrame:
        return self._distinct(name)

    def raw(self, name: str) -> DataFrame:
        return self._raw(name)


# ---------------------------------------------------------------- csgo

def csgo_parts(contests: DataFrame, lines: DataFrame) -> dict[str, DataFrame]:
    matches = csgo.csgo_matches(contests)
    stats = csgo.team_player_stats(csgo.lines_of_matches(lines, matches))
    winrate = history.team_winrate(history.unpivot_sides(contests))
    h2h = history.head_to_head(contests)
    profiles = csgo.team_profiles(stats, winrate)
    enriched = csgo.enrich_both_sides(matches, profiles)
    with_h2h = csgo.attach_head_to_head(enriched, h2h)
    return {"stats": stats, "profiles": profiles, "h2h": h2h, "enriched": enriched, "with_h2h": with_h2h,
            "augmented": csgo.augment_cold_start(with_h2h)}


def csgo_training_set(raw_contests: DataFrame, raw_lines: DataFrame, seed: int) -> dict[str, DataFrame]:
    """The sampled csgo training table over validated raw tables, with the
    quarantined contests and orphan lines."""
    clean, bad = split_contests(raw_contests)
    lines, orphans = split_player_lines(raw_lines, raw_contests)
    parts = csgo_parts(clean.drop("year"), lines)
    sampled = csgo.sample_rows(parts["augmented"], seed).where(F.col("t1_winner").isNotNull())
    table = sampled.select("match_id", "cold", "t1_winner",
                           *[F.coalesce(F.col(c), F.lit(0).cast(sampled.schema[c].dataType)).alias(c)
                             for c in csgo.FEATURES])
    return {"table": table, "bad_contests": bad, "orphan_lines": orphans}


# ---------------------------------------------------------------- dota

def dota_parts(contests: DataFrame, lines: DataFrame, squads: DataFrame) -> dict[str, DataFrame]:
    part = dota.team_participation(contests, squads)
    pmt = dota.player_match_team(lines, contests, squads)
    totals = dota.match_team_totals(pmt)
    dated = dota.dated_totals(totals, contests)
    year_winrate = dota.team_year_winrate(part)
    profile = dota.team_year_profile(dated, year_winrate)
    return {"participation": part, "totals": totals, "dated": dated, "year_winrate": year_winrate, "profile": profile,
            "tvc": dota.team_vs_competitor(contests, profile)}


def latest_profiles(profile: DataFrame) -> DataFrame:
    """Each dota team's profile of its most recent year."""
    latest = F.max_by(F.struct(*dota.PROFILE_FEATURES), "year_of_game")
    agg = profile.groupBy("team_id").agg(latest.alias("_p"))
    return agg.select("team_id", *[F.col("_p." + c).alias(c) for c in dota.PROFILE_FEATURES])


# ---------------------------------------------------------------- training rows

def training_rows(game: str, t: Tables, seed: int) -> DataFrame:
    """Labelled rows of a game: features zero-filled, ``label`` and ``key``."""
    spec = SPECS[game]
    if game == "csgo":
        rows = csgo_training_set(t.raw("contests"), t.raw("player_lines"), seed)["table"]
        key = F.col("match_id").cast("string")
    elif game == "dota":
        parts = dota_parts(t.distinct("contests"), t.distinct("player_lines"), t.distinct("squads"))
        rows = dota.dota_training_set(parts["tvc"])
        key = F.concat_ws("-", F.col("t1_id").cast("string"), F.col("t2_id").cast("string"))
    else:
        rows = lol.lol_training_set(t.distinct("lol_averaged"))
        key = F.col("match_url")
    label = F.col(spec.label)
    return rows.select(key.alias("key"),
                       *[zero_filled(F.col(c)).alias(c) for c in spec.features],
                       label.cast("double").alias("label")).where(F.col("label").isNotNull())


# ---------------------------------------------------------------- offers

def game_profiles(game: str, t: Tables) -> dict[str, DataFrame]:
    """The static per-team (and per-pair) tables that a game's team pairs are joined to."""
    if game == "csgo":
        parts = csgo_parts(t.distinct("contests"), t.distinct("player_lines"))
        return {"profiles": parts["profiles"], "h2h": parts["h2h"]}
    if game == "dota":
        parts = dota_parts(t.distinct("contests"), t.distinct("player_lines"), t.distinct("squads"))
        return {"latest": latest_profiles(parts["profile"])}
    return {"profiles": lol.team_profile_mean(t.distinct("lol_averaged"))}


def _csgo_pairs(t: Tables, asked: DataFrame, profiles: dict[str, DataFrame]) -> DataFrame:
    """The first pair of candidates with data, else the first one tried, with its features."""
    resolved = resolve.resolve_clean_name(resolve.names_of_offers(asked), t.distinct("squads"),
                                          t.raw("name_aliases"))
    tried = resolve.pair_candidates(asked.withColumn("offer_id", F.struct("team1", "team2")), resolved,
                                    profiles["profiles"])
    best = F.min(F.struct(~F.col("chosen"), F.col("try_pos"), F.col("t1_id"), F.col("t2_id"))).alias("_best")
    picks = tried.groupBy("offer_id").agg(best).select(
        "offer_id.team1", "offer_id.team2", F.col("_best.t1_id").alias("_t1"), F.col("_best.t2_id").alias("_t2"))
    wanted = picks.select(F.col("_t1").alias("t1_id"), F.col("_t2").alias("t2_id"))
    features = csgo.cold_start_matchup(wanted, profiles["profiles"], profiles["h2h"]).select(
        F.col("team_1_id").alias("_t1"), F.col("team_2_id").alias("_t2"), *csgo.FEATURES, F.lit(True).alias("_has"))
    return asked.join(picks, ["team1", "team2"], "left").join(features, ["_t1", "_t2"], "left")


def _both_sides(asked: DataFrame, resolved: DataFrame) -> DataFrame:
    """``asked`` with the one team that each of its names resolves to."""
    for side in ("1", "2"):
        asked = asked.join(resolved.select(F.col("name").alias("team" + side),
                                           F.col("team_id").alias("_t" + side)), "team" + side, "left")
    return asked


def _dota_pairs(t: Tables, asked: DataFrame, profiles: dict[str, DataFrame]) -> DataFrame:
    resolved = resolve.resolve_word_key_fallback(resolve.names_of_offers(asked), t.distinct("squads"))
    latest = profiles["latest"]
    own = latest.select(F.col("team_id").alias("_t1"), *dota.PROFILE_FEATURES, F.lit(True).alias("_h1"))
    other = latest.select(F.col("team_id").alias("_t2"),
                          *[F.col(c).alias("c_" + c) for c in dota.PROFILE_FEATURES], F.lit(True).alias("_h2"))
    return _both_sides(asked, resolved).join(own, "_t1", "left").join(other, "_t2", "left") \
        .withColumn("_has", F.col("_h1") & F.col("_h2"))


def _lol_pairs(t: Tables, asked: DataFrame, profiles: dict[str, DataFrame]) -> DataFrame:
    resolved = resolve.resolve_substring(resolve.names_of_offers(asked), t.distinct("squads"))
    known = profiles["profiles"].select("name", F.lit(True).alias("_h1"))
    sides = resolve.matchup_by_name(asked.withColumn("offer_id", F.struct("team1", "team2")), resolved,
                                    profiles["profiles"], lol.SHARED, lol.MAIN_ONLY) \
        .join(known, "name", "left").join(known.select(F.col("name").alias("c_name"), F.col("_h1").alias("_h2")),
                                          "c_name", "left")
    features = sides.select("offer_id.team1", "offer_id.team2", *lol.FEATURES,
                            (F.col("_h1") & F.col("_h2")).alias("_has"))
    return _both_sides(asked, resolved).join(features, ["team1", "team2"], "left")


_PAIRS = {"csgo": _csgo_pairs, "dota": _dota_pairs, "lol": _lol_pairs}


def pair_features(game: str, t: Tables, asked: DataFrame,
                  profiles: dict[str, DataFrame] | None = None) -> DataFrame:
    """What is known about each pair of named teams, one row per distinct ``team1`` and ``team2``.

    Names are resolved and features built once per pair, however many offers name it.
    Added columns: ``team1_id``, ``team2_id``, ``resolution`` (team_not_found, no_match_data or
    null) and the game's model features, zero-filled.

    ``profiles`` are the game's static tables (see :func:`game_profiles`); a caller with many
    requests stores them once. They and the pairs are read by several branches of the plan, so
    without ``profiles`` both are checkpointed here: one row per team or pair.
    """
    ensure_checkpoint_dir(asked.sparkSession)
    if profiles is None:
        profiles = {name: df.checkpoint() for name, df in game_profiles(game, t).items()}
    pairs = asked.select("team1", "team2").where("team1 is not null and team2 is not null").distinct().checkpoint()
    rows = _PAIRS[game](t, pairs, profiles)
    missing = F.col("_t1").isNull() | F.col("_t2").isNull()
    resolution = F.when(missing, F.lit("team_not_found")).when(F.col("_has").isNull(), F.lit("no_match_data"))
    return rows.select("team1", "team2", F.col("_t1").alias("team1_id"), F.col("_t2").alias("team2_id"),
                       resolution.alias("resolution"), *[zero_filled(F.col(c)).alias(c) for c in SPECS[game].features])


def offers_of(game: str, t: Tables) -> DataFrame:
    """One row per distinct snapshot of ``game``."""
    return odds.snapshot_offers(t.distinct("offer_snapshots").where(F.col("game") == game))


def with_pairs(offers: DataFrame, pairs: DataFrame) -> DataFrame:
    """``offers`` with the columns of their pair and a status that says whether they can be scored.

    status: the pair's resolution, else bad_odds for unusable team-1 odds, else ok.
    """
    known = pairs.withColumn("_asked", F.lit(True))
    return offers.join(known, ["team1", "team2"], "left").withColumn("status", F.coalesce(
        F.when(F.col("_asked").isNull(), F.lit("team_not_found")), F.col("resolution"),
        F.when(~odds.odds_usable(F.col("team_1_odds")), F.lit("bad_odds")), F.lit("ok"))).drop("_asked")


def offer_status(game: str, t: Tables) -> DataFrame:
    """Every offer of ``game`` with its teams and its status."""
    offers = offers_of(game, t)
    pairs = pair_features(game, t, offers).select("team1", "team2", "team1_id", "team2_id", "resolution")
    return with_pairs(offers, pairs).select("offer_id", "game", "team1_id", "team2_id", "status")
