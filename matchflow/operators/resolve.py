"""Resolve bookmaker team names to stored teams, per game.

* csgo: the offer name with noise words removed and aliases applied must
  equal a stored name; every such team is a candidate.
* dota: word keys (letters, digits, underscore) must be equal; without an
  equal key, a team whose key contains the offer's key is taken.
* lol: a team whose lower-cased name contains the offer name is taken.

Names are resolved once per distinct name and joined back to offers, so a
popular name costs one lookup. "Contains" lookups are equi-joins against every
substring of the stored keys (stored names are short), never a nested-loop
join of names against teams. Each substring keeps its best team only, before the
join: a short name is in many stored ones. These joins are merge joins by a hint. Spark
takes the size of the substrings for that of the few teams they come from, and would
broadcast them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchflow.functions.text import normalize_name, strip_noise, word_key


def offer_names(snapshots: DataFrame, game: str) -> DataFrame:
    """Distinct team1 and team2 texts of one game's snapshots."""
    return names_of_offers(snapshots.where(F.col("game") == game))


def names_of_offers(offers: DataFrame) -> DataFrame:
    """Distinct team1 and team2 texts of ``offers``, both read in one pass."""
    return offers.select(F.explode(F.array("team1", "team2")).alias("name")).distinct()


def apply_aliases(key: DataFrame, aliases: DataFrame, col: str) -> DataFrame:
    """Replace ``col`` by its canonical name where the alias table lists it.

    The alias table is a short hand-kept list, but no hint forces a
    broadcast: Spark broadcasts it only when its measured size is under
    ``spark.sql.autoBroadcastJoinThreshold`` (checked again at run time by
    adaptive execution), and uses a shuffled join for a list that outgrows it.
    """
    a = aliases.select(F.col("alias").alias("_alias"), F.col("canonical").alias("_canonical"))
    joined = key.join(a, F.col(col) == F.col("_alias"), "left")
    return joined.withColumn(col, F.coalesce("_canonical", col)).drop("_alias", "_canonical")


def team_name_keys(squads: DataFrame, aliases: DataFrame) -> DataFrame:
    """The three lookup keys of every stored team name."""
    base = squads.select("team_id", "game", normalize_name("team_name").alias("normalized"),
                         strip_noise("team_name").alias("clean_key"),
                         word_key("team_name").alias("word_key"))
    return apply_aliases(base, aliases, "clean_key").select(
        "team_id", "game", "normalized", "clean_key", "word_key")


def resolve_clean_name(names: DataFrame, squads: DataFrame, aliases: DataFrame) -> DataFrame:
    """Each csgo offer name with its clean key and all teams stored under it."""
    keyed = apply_aliases(names.select("name", strip_noise("name").alias("clean_key")), aliases,
                          "clean_key")
    stored = (squads.where(F.col("game") == "csgo")
              .select(normalize_name("team_name").alias("clean_key"), "team_id")
              .groupBy("clean_key").agg(F.sort_array(F.collect_set("team_id")).alias("team_ids")))
    return (keyed.join(stored, "clean_key", "left")
            .select("name", "clean_key",
                    F.coalesce("team_ids", F.array().cast("array<bigint>")).alias("team_ids")))


def _dota_keys(squads: DataFrame) -> DataFrame:
    return (squads.where(F.col("game") == "dota")
            .select("team_id", word_key("team_name").alias("team_key"))
            .where(F.length("team_key") > 0))


def resolve_word_key(names: DataFrame, squads: DataFrame) -> DataFrame:
    """Each dota offer name with the smallest team id of an equal word key."""
    keyed = names.select("name", word_key("name").alias("word_key"))
    stored = (_dota_keys(squads).groupBy(F.col("team_key").alias("word_key"))
              .agg(F.min("team_id").alias("team_id"), F.count(F.lit(1)).alias("n_candidates")))
    return (keyed.join(stored, "word_key", "left")
            .select("name", "word_key", "team_id",
                    F.coalesce("n_candidates", F.lit(0)).cast("long").alias("n_candidates")))


def substrings(text: Column) -> Column:
    """Every non-empty substring of ``text`` (an empty text gives none)."""
    n = F.length(text)
    starts = F.sequence(F.lit(1), F.greatest(n, F.lit(1)))
    nested = F.transform(starts, lambda i: F.transform(
        F.sequence(i, F.greatest(n, i)), lambda j: F.substring(text, i, j - i + 1)))
    return F.when(n > 0, F.array_distinct(F.flatten(nested))).otherwise(F.array().cast("array<string>"))


def resolve_word_key_fallback(names: DataFrame, squads: DataFrame) -> DataFrame:
    """Equal word key first ('exact'); else the shortest containing key ('contains')."""
    exact = resolve_word_key(names, squads)
    unmatched = exact.where(F.col("team_id").isNull() & (F.length("word_key") > 0)).select(
        "name", "word_key")
    stored = _dota_keys(squads).groupBy("team_key").agg(F.min("team_id").alias("team_id"))
    best = (stored.select(F.struct(F.length("team_key").alias("key_len"), "team_id").alias("_team"),
                          F.explode(substrings(F.col("team_key"))).alias("word_key"))
            .groupBy("word_key").agg(F.min("_team").alias("_best")))
    contains = unmatched.join(best.hint("merge"), "word_key").select(
        "name", F.col("_best.team_id").alias("_contains_id"))
    return (exact.join(contains, "name", "left")
            .select("name", "word_key",
                    F.coalesce("team_id", "_contains_id").alias("team_id"),
                    F.when(F.col("team_id").isNotNull(), F.lit("exact"))
                    .when(F.col("_contains_id").isNotNull(), F.lit("contains")).alias("how")))


def resolve_substring(names: DataFrame, squads: DataFrame) -> DataFrame:
    """Each lol offer name with one team whose lower-cased name contains it.

    Preference: an equal name, then the shortest, then the smaller name in
    code-point order, then the smaller id.
    """
    keyed = names.select("name", normalize_name("name").alias("key"))
    stored = (squads.where(F.col("game") == "lol")
              .groupBy(normalize_name("team_name").alias("norm"))
              .agg(F.min(F.struct("team_id", "team_name")).alias("team")))
    # Of the names that contain a key, one that equals it is the shortest.
    best = (stored.select(F.struct(F.length("norm").alias("len"), "norm", "team").alias("_name"),
                          F.explode(substrings(F.col("norm"))).alias("key"))
            .groupBy("key").agg(F.min("_name").alias("_best")))
    return (keyed.join(best.hint("merge"), "key", "left")
            .select("name", F.col("_best.team.team_id").alias("team_id"),
                    F.col("_best.team.team_name").alias("team_name")))


def pair_candidates(offers: DataFrame, resolved: DataFrame, profile_ids: DataFrame) -> DataFrame:
    """Team id pairs tried per csgo offer, zipping the candidate lists and
    cycling the shorter; ``chosen`` marks the first pair with data."""
    r1 = resolved.select(F.col("name").alias("team1"), F.col("team_ids").alias("ids1"))
    r2 = resolved.select(F.col("name").alias("team2"), F.col("team_ids").alias("ids2"))
    both = (offers.select("offer_id", "team1", "team2").join(r1, "team1").join(r2, "team2")
            .where((F.size("ids1") > 0) & (F.size("ids2") > 0)))
    m, n = F.size("ids1"), F.size("ids2")
    tries = both.select("offer_id", "ids1", "ids2",
                        F.explode(F.sequence(F.lit(0), F.greatest(m, n) - 1)).alias("try_pos"))
    tries = tries.select("offer_id", F.col("try_pos").cast("int").alias("try_pos"),
                         F.get("ids1", F.pmod(F.col("try_pos"), m)).alias("t1_id"),
                         F.get("ids2", F.pmod(F.col("try_pos"), n)).alias("t2_id"))
    known = profile_ids.select("team_id").distinct()
    k1 = known.select(F.col("team_id").alias("t1_id"), F.lit(True).alias("_has1"))
    k2 = known.select(F.col("team_id").alias("t2_id"), F.lit(True).alias("_has2"))
    flagged = (tries.join(k1, "t1_id", "left").join(k2, "t2_id", "left")
               .withColumn("has_data", F.coalesce("_has1", F.lit(False)) & F.coalesce("_has2", F.lit(False))))
    first = F.min(F.when(F.col("has_data"), F.col("try_pos"))).over(Window.partitionBy("offer_id"))
    return flagged.select("offer_id", "try_pos", "t1_id", "t2_id", "has_data",
                          F.coalesce(F.col("try_pos") == first, F.lit(False)).alias("chosen"))


def matchup_by_name(offers: DataFrame, resolved: DataFrame, profiles: DataFrame,
                    shared: list[str], main_only: list[str]) -> DataFrame:
    """Profiles of the two lol teams named in each offer, side by side."""
    r = resolved.select("name", normalize_name("team_name").alias("resolved_name"))
    own = profiles.select(F.col("name").alias("name"), *shared, *main_only)
    comp = profiles.select(F.col("name").alias("c_name"), *[F.col(c).alias("c_" + c) for c in shared])
    sides = (offers.select("offer_id", "team1", "team2")
             .join(r.select(F.col("name").alias("team1"), F.col("resolved_name").alias("name")), "team1", "left")
             .join(r.select(F.col("name").alias("team2"), F.col("resolved_name").alias("c_name")), "team2", "left"))
    return (sides.join(own, "name", "left").join(comp, "c_name", "left")
            .select("offer_id", "name", "c_name", *shared, *main_only, *["c_" + c for c in shared]))


def resolution_summary(offers: DataFrame, names: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per game and bookmaker, how far its offers get on their way to a score.

    ``offers`` have ``game``, ``bookmaker``, ``team1``, ``team2`` and ``usable``
    (odds that can be scored). ``names`` tell for each ``game`` and ``name``
    whether it is ``found`` and has data of its own (``known``). ``pairs`` are
    further ``game``, ``team1``, ``team2`` with data. Each count includes only
    offers of the one before it.
    """
    each = offers.groupBy("game", "bookmaker", "team1", "team2").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("usable").alias("n_usable"))
    for side in ("1", "2"):
        each = each.join(names.select("game", F.col("name").alias("team" + side),
                                      F.col("found").alias("found" + side),
                                      F.col("known").alias("known" + side)), ["game", "team" + side], "left")
    each = each.join(pairs.select("game", "team1", "team2", F.lit(True).alias("listed")),
                     ["game", "team1", "team2"], "left")
    found = F.col("found1") & F.col("found2")
    data = found & (F.coalesce("listed", F.lit(False)) | (F.col("known1") & F.col("known2")))

    def total(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(F.lit(0)))

    return each.groupBy("game", "bookmaker").agg(
        F.sum("n").alias("n_offers"), total("n", found).alias("n_teams_found"),
        total("n", data).alias("n_with_data"), total("n_usable", data).alias("n_scoreable"))
