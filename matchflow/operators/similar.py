"""The most similar stored team for names that no resolver finds.

Similarity is the edit distance of the clean keys. Comparing every name with every
team is avoided by searching in rounds of growing distance. Two texts at most k edits
apart share a piece: cut the stored key into k + 1 pieces, and at least one of them occurs
unchanged, and nearly in place, in the name. So each round is an equi-join on pieces. A name leaves as soon as a round finds
it a team, since no team can be nearer than those the round covers. Names that resemble
nothing are compared at last with the keys of about their length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchflow.session import ensure_checkpoint_dir

#: Distances that the rounds with segments cover. More edits leave segments too short to tell keys apart.
SEGMENT_ROUNDS = (1, 3, 7)


def _segment(size: Column, i: Column, k: int) -> tuple[Column, Column]:
    """Start (from 0) and length of piece ``i`` of a key of ``size`` characters cut into k + 1."""
    short = F.floor(size / (k + 1)).cast("int")
    first_long = k + 1 - size % (k + 1)
    return i * short + F.greatest(i - first_long, F.lit(0)), short + (i >= first_long).cast("int")


def _flat(size: Column) -> Column:
    return F.array(F.struct(size.alias("size"), F.lit(0).alias("i"), F.lit("").alias("piece")))


def _key_pieces(key: Column, k: int) -> Column:
    """``size``, ``i`` and ``piece`` of a stored key; one empty piece where it can't be cut."""
    size = F.length(key)
    if k not in SEGMENT_ROUNDS:
        return _flat(size)

    def piece(i: Column) -> Column:
        start, length = _segment(size, i, k)
        return F.struct(size.alias("size"), i.alias("i"), F.substring(key, start + 1, length).alias("piece"))
    return F.when(size > k, F.transform(F.sequence(F.lit(0), F.lit(k)), piece)).otherwise(_flat(size))


def _name_pieces(key: Column, k: int) -> Column:
    """All pieces that a stored key within ``k`` edits could share with the name's ``key``.

    With piece ``i`` the first that is unchanged, at most ``i`` edits come before it and
    ``k - i`` after it, which limits how far it can have moved.
    """
    own = F.length(key)
    sizes = F.sequence(F.greatest(own - k, F.lit(1)), own + k)
    if k not in SEGMENT_ROUNDS:
        return F.flatten(F.transform(sizes, _flat))

    def places(size: Column, i: Column) -> Column:
        start, length = _segment(size, i, k)
        low = F.greatest(start - i, start + own - size - (k - i), F.lit(0))
        high = F.least(start + i, start + own - size + (k - i), own - length)
        return F.when(low <= high, F.transform(F.sequence(low, F.greatest(low, high)), lambda at: F.struct(
            size.alias("size"), i.alias("i"), F.substring(key, at + 1, length).alias("piece")))) \
            .otherwise(F.array().cast("array<struct<size: int, i: int, piece: string>>"))

    def by_size(size: Column) -> Column:
        return F.when(size > k, F.flatten(F.transform(F.sequence(F.lit(0), F.lit(k)),
                                                      lambda i: places(size, i)))).otherwise(_flat(size))
    return F.array_distinct(F.flatten(F.transform(sizes, by_size)))


def nearest_teams(names: DataFrame, teams: DataFrame) -> DataFrame:
    """``game``, ``key``, ``team_id`` and ``distance`` of the team nearest to each distinct key.

    ``names`` has ``game`` and ``key``; ``teams`` has ``game``, ``key`` and ``team_id``. Equal
    distances go to the smallest ``team_id``. Empty keys, and games without teams, have no row.
    """
    ensure_checkpoint_dir(names.sparkSession)
    stored = teams.where(F.length("key") > 0).groupBy("game", "key").agg(F.min("team_id").alias("team_id")) \
        .checkpoint()
    left = names.where(F.length("key") > 0).select("game", "key").distinct() \
        .join(stored.select("game").distinct(), "game", "left_semi").checkpoint()
    found = left.select("game", "key", F.lit(None).cast("long").alias("team_id"),
                        F.lit(None).cast("int").alias("distance")).where("false")
    k = SEGMENT_ROUNDS[0]
    while not left.isEmpty():
        pieces = stored.select("game", F.col("key").alias("_stored"), "team_id",
                               F.inline(_key_pieces(F.col("key"), k)))
        pairs = left.select("game", "key", F.inline(_name_pieces(F.col("key"), k))) \
            .join(pieces, ["game", "size", "i", "piece"])
        distance = F.levenshtein("key", "_stored", k)
        near = pairs.select("game", "key", F.struct(distance.alias("distance"), "team_id").alias("near")) \
            .where("near.distance >= 0").groupBy("game", "key").agg(F.min("near").alias("near")) \
            .select("game", "key", "near.team_id", "near.distance").checkpoint()
        found = found.unionByName(near)
        left = left.join(near, ["game", "key"], "left_anti").checkpoint()
        k = 2 * k + 1
    return found


def suggest_aliases(names: DataFrame, keys: DataFrame) -> DataFrame:
    """The most similar known team for each name.

    ``names`` has ``game``, ``name``, ``n_offers`` and ``clean_key``; ``keys`` are the name keys
    of all teams. Names without a clean key, or of a game without teams, get nulls.
    """
    nearest = nearest_teams(names.select("game", F.col("clean_key").alias("key")),
                            keys.select("game", F.col("clean_key").alias("key"), "team_id"))
    known = keys.groupBy("team_id").agg(F.min("normalized").alias("canonical"))
    return names.join(nearest.withColumnRenamed("key", "clean_key"), ["game", "clean_key"], "left") \
        .join(known, "team_id", "left") \
        .select("game", "name", "n_offers", "clean_key", "team_id", "canonical", "distance")
