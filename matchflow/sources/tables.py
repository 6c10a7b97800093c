"""Declared schemas of the input tables and a checked reader.

Every job reads its inputs through :func:`read_table`, which compares the
file's schema with the declared one before any data is read (footer metadata
only) and fails on a missing column or a column of another type. The declared
columns are then selected, so the Parquet scan prunes everything else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L, S, B, I, D = T.LongType(), T.StringType(), T.BooleanType(), T.IntegerType(), T.DoubleType()
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


DOTA_MEASURES = ("kills", "deaths", "assists", "worth", "last_hits", "denies", "gold_min",
                 "xp_min", "dmg_heroes", "healing", "dmg_buildings")

# The fifteen LoL features both teams have, in model order.
LOL_SHARED = ("avg", "gold_per_minute", "gold_differential_per_minute", "gold_differential_at_15",
              "cs_differential_at_15", "tower_differential_at_15", "tower_ratio", "first_tower",
              "damage_per_minute", "kills_per_game", "deaths_per_game", "kda", "dragon_game",
              "dragons_15", "nashors_game")
LOL_MAIN_ONLY = ("cs_per_minute", "wards_per_minute")

_LOL_MATCHUP_DOUBLES = ("gold_per_minute", "gold_differential_per_minute", "gold_differential_at_15",
                        "cs_differential_at_15", "tower_differential_at_15", "tower_ratio",
                        "first_tower", "damage_per_minute", "kills_per_game", "deaths_per_game",
                        "kda", "dragons_15")
LOL_PACKED = ("win_to_lose", "dragon_game", "herald_game", "nashors_game")

SCHEMAS: dict[str, T.StructType] = {
    "squads": _schema(("team_id", L), ("game", S), ("team_name", S), ("region", S),
                      ("added_at", TS)),
    "contests": _schema(("match_id", L), ("game", S), ("series_link", S), ("match_link", S),
                        ("t1_id", L), ("t2_id", L), ("t1_winner", B), ("t2_winner", B),
                        ("best_of", I), ("ended_text", S), ("ended_at", TS), ("loaded_at", TS)),
    "player_lines": _schema(("match_id", L), ("team_id", L), ("player", S), ("kills", L),
                            ("deaths", L), ("assists", L), ("headshots", L), ("kd_diff", L),
                            ("fk_diff", L), ("rating1", D), ("rating2", D), ("worth", L),
                            ("last_hits", L), ("denies", L), ("gold_min", L), ("xp_min", L),
                            ("dmg_heroes", L), ("healing", L), ("dmg_buildings", L)),
    "series_results": _schema(("match_link", S), ("series_link", S), ("team_id", L),
                              ("result", S)),
    "lol_matchups": _schema(
        ("match_url", S), ("name", S), ("c_name", S), ("team_id", L), ("c_team_id", L),
        ("season", S), ("region", S), ("main_team_won", B),
        *[(c, S) for c in LOL_PACKED], *[("c_" + c, S) for c in LOL_PACKED],
        *[(c, D) for c in _LOL_MATCHUP_DOUBLES], *[("c_" + c, D) for c in _LOL_MATCHUP_DOUBLES],
        ("cs_per_minute", D), ("wards_per_minute", D), ("ffs", L)),
    "lol_averaged": _schema(
        ("match_url", S), ("name", S), ("c_name", S), ("main_team_won", B),
        *[(c, D) for c in LOL_SHARED], *[("c_" + c, D) for c in LOL_SHARED],
        *[(c, D) for c in LOL_MAIN_ONLY]),
    "odds_pages": _schema(("page_id", L), ("bookmaker", S), ("layout", S), ("url", S),
                          ("captured_at", TS), ("received_at", TS), ("html", S)),
    "offer_snapshots": _schema(("snapshot_id", L), ("captured_at", TS), ("bookmaker", S),
                               ("game", S), ("tournament", S), ("game_title", S), ("game_id", S),
                               ("team1", S), ("team2", S), ("team_1_rate", S),
                               ("team_2_rate", S), ("datum", S), ("my_bid_status", S)),
    "settled_offers": _schema(("offer_id", L), ("match_id", L), ("captured_at", TS), ("bookmaker", S),
                              ("game", S), ("team1", S), ("team2", S), ("team_1_rate", S),
                              ("team_2_rate", S)),
    "name_aliases": _schema(("alias", S), ("canonical", S)),
}


class SchemaMismatch(ValueError):
    """An input table lacks a declared column or holds it with another type."""


def _compatible(found: T.DataType, declared: T.DataType) -> bool:
    timestamps = (T.TimestampType, T.TimestampNTZType)
    if isinstance(declared, timestamps) and isinstance(found, timestamps):
        return True
    return found == declared


def check_schema(df: DataFrame, declared: T.StructType, name: str) -> DataFrame:
    """Fail unless ``df`` has every declared column with its type; keep only those."""
    found = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in declared.fields if f.name not in found]
    wrong = [f"{f.name}: {found[f.name].simpleString()} instead of {f.dataType.simpleString()}"
             for f in declared.fields
             if f.name in found and not _compatible(found[f.name], f.dataType)]
    if missing or wrong:
        raise SchemaMismatch(f"table {name}: missing {missing}, wrong types {wrong}")
    return df.select(*[f.name for f in declared.fields])


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``name`` from ``data_dir`` and check it against its declared schema."""
    df = spark.read.parquet(table_path(data_dir, name))
    declared = SCHEMAS.get(name)
    return df if declared is None else check_schema(df, declared, name)


# Tables whose rows are equal whenever their key (first column, never null) is
# equal: one row per key is then the same as one row per distinct row. The
# columns jobs filter on follow the key; the key fixes them, so grouping by
# them changes nothing, and it lets those filters reach the Parquet scan.
ROW_KEYS: dict[str, list[str]] = {
    "squads": ["team_id", "game"],
    "contests": ["match_id", "game"],
    "odds_pages": ["page_id", "bookmaker", "layout"],
    "offer_snapshots": ["snapshot_id", "game", "bookmaker"],
    "settled_offers": ["offer_id"],
    "name_aliases": ["alias"],
}


def read_distinct(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table with exact repeated rows kept once.

    Where repeats are known to share a key, rows are de-duplicated on that key
    alone. Spark plans that as an aggregate on the key, so columns a job never
    uses are pruned from the scan and the shuffle; a whole-row distinct would
    read and shuffle every column.
    """
    df = read_table(spark, data_dir, name)
    key = ROW_KEYS.get(name)
    return df.dropDuplicates(key) if key else df.dropDuplicates()
