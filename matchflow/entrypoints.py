"""One function per job, each taking ``(spark, data_dir)``.

``data_dir`` is a folder of Parquet tables named after the inputs (contests,
player_lines, squads, ...). Each function reads what it needs through the
checked reader, composes operators from :mod:`matchflow.operators` and
returns the result as a lazy DataFrame. Jobs that write tables put them under
:func:`matchflow.session.output_root` for that folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.functions import text as tx
from matchflow.operators import csgo, dota, history, lol, odds, offers, prior_form, resolve, similar, strength
from matchflow.operators import model as M
from matchflow.plans import backtest, capture, compare, games, recommend, settled, training
from matchflow.plans.games import GAMES, Tables
from matchflow.session import output_root
from matchflow.sources import current_odds, loaders, sinks
from matchflow.sources.pages import page_elements
from matchflow.streaming import jobs as stream_jobs
from matchflow.streaming.jobs import table_stream
from matchflow.sources.tables import read_distinct, read_table

DEFAULT_SEED = 7


class Inputs:
    """Distinct input tables of one dataset, read lazily and once per job."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark, self.data_dir = spark, data_dir
        self._cache: dict[str, DataFrame] = {}

    def distinct(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_distinct(self.spark, self.data_dir, name)
        return self._cache[name]

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @property
    def contests(self) -> DataFrame:
        return self.distinct("contests")

    @property
    def lines(self) -> DataFrame:
        return self.distinct("player_lines")

    @property
    def squads(self) -> DataFrame:
        return self.distinct("squads")


# ---------------------------------------------------------------- history

def unpivot_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.unpivot_sides(Inputs(spark, data_dir).contests)


def team_winrate(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.team_winrate(history.unpivot_sides(Inputs(spark, data_dir).contests))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.head_to_head(Inputs(spark, data_dir).contests)


def teams_by_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.teams_by_games(team_winrate(spark, data_dir))


def team_or_pair_stats(spark: SparkSession, data_dir: str, team_id: int = 101,
                       opponent_id: int | None = 1046) -> DataFrame:
    inp = Inputs(spark, data_dir)
    wr = history.team_winrate(history.unpivot_sides(inp.contests))
    return history.team_or_pair_stats(wr, history.head_to_head(inp.contests), team_id, opponent_id)


def prior_team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return history.prior_team_form(history.unpivot_sides(inp.contests), inp.contests)


def prior_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.prior_head_to_head(Inputs(spark, data_dir).contests)


def link_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Inputs(spark, data_dir).contests
    return c.select("match_id", tx.link_id("match_link").alias("match_link_id"),
                    tx.link_id("series_link").alias("series_link_id")).dropDuplicates(["match_id"])


def team_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strength of every team by whom it beat and lost to, over the valid contests."""
    clean, _ = loaders.split_contests(read_table(spark, data_dir, "contests"))
    return strength.team_strengths(clean)


# ---------------------------------------------------------------- dota

def _dota_parts(inp: Inputs) -> dict[str, DataFrame]:
    return games.dota_parts(inp.contests, inp.lines, inp.squads)


def team_participation(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return dota.team_participation(inp.contests, inp.squads)


def player_match_team(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return dota.player_match_team(inp.lines, inp.contests, inp.squads).select(
        "match_id", "team_id", "team_name", "game", "year", "player", "kills", "deaths", "assists")


def match_team_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dota_parts(Inputs(spark, data_dir))["totals"]


def team_year_winrate(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dota_parts(Inputs(spark, data_dir))["year_winrate"]


def team_year_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dota_parts(Inputs(spark, data_dir))["profile"]


def attach_year_winrate(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _dota_parts(Inputs(spark, data_dir))
    return dota.attach_year_winrate(p["dated"], p["year_winrate"])


def team_vs_competitor(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dota_parts(Inputs(spark, data_dir))["tvc"]


def series_games(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return dota.series_games(inp.distinct("series_results"), inp.contests)


def series_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    return dota.series_outcome(series_games(spark, data_dir))


def reduce_games_to_series(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    outcome = dota.series_outcome(dota.series_games(inp.distinct("series_results"), inp.contests))
    return dota.reduce_games_to_series(outcome, _dota_parts(inp)["dated"])


def pair_majority_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return dota.pair_majority_label(team_vs_competitor(spark, data_dir))


def dota_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return dota.dota_training_set(team_vs_competitor(spark, data_dir))


def dota_pair_split(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    return dota.pair_split(dota_training_set(spark, data_dir), seed)


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    from matchflow.operators.model import probability_metrics
    tvc = team_vs_competitor(spark, data_dir).where(F.col("t1_winner").isNotNull())
    scored = tvc.select(dota.stand_in_probability(F.col("winrate"), F.col("c_winrate")).alias("p"),
                        F.col("t1_winner").cast("double").alias("y"))
    return probability_metrics(scored, "p", "y")


# ---------------------------------------------------------------- csgo

def _csgo_parts(inp: Inputs) -> dict[str, DataFrame]:
    return games.csgo_parts(inp.contests, inp.lines)


def team_player_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return _csgo_parts(Inputs(spark, data_dir))["stats"]


def enrich_both_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    return _csgo_parts(Inputs(spark, data_dir))["enriched"]


def attach_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    return _csgo_parts(Inputs(spark, data_dir))["with_h2h"]


def augment_cold_start(spark: SparkSession, data_dir: str) -> DataFrame:
    return _csgo_parts(Inputs(spark, data_dir))["augmented"]


def sample_rows(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    return csgo.sample_rows(augment_cold_start(spark, data_dir), seed)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return csgo.assemble_features(augment_cold_start(spark, data_dir))


def holdout_split(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    return csgo.holdout_split(augment_cold_start(spark, data_dir), seed).select(
        "match_id", "cold", "split")


# ---------------------------------------------------------------- names

def _aliases(inp: Inputs) -> DataFrame:
    return inp.raw("name_aliases")


def team_name_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return resolve.team_name_keys(inp.squads, _aliases(inp))


def _names(inp: Inputs, game: str) -> DataFrame:
    return resolve.offer_names(inp.distinct("offer_snapshots"), game)


def resolve_clean_name(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return resolve.resolve_clean_name(_names(inp, "csgo"), inp.squads, _aliases(inp))


def resolve_word_key(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return resolve.resolve_word_key(_names(inp, "dota"), inp.squads)


def resolve_word_key_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return resolve.resolve_word_key_fallback(_names(inp, "dota"), inp.squads)


def resolve_substring(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return resolve.resolve_substring(_names(inp, "lol"), inp.squads)


def _game_offers(inp: Inputs, game: str) -> DataFrame:
    return odds.snapshot_offers(inp.distinct("offer_snapshots").where(F.col("game") == game))


def _pair_candidates(inp: Inputs, parts: dict[str, DataFrame]) -> DataFrame:
    resolved = resolve.resolve_clean_name(_names(inp, "csgo"), inp.squads, _aliases(inp))
    return resolve.pair_candidates(_game_offers(inp, "csgo"), resolved, parts["profiles"])


def pair_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return _pair_candidates(inp, _csgo_parts(inp))


def cold_start_matchup(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    parts = _csgo_parts(inp)
    chosen = _pair_candidates(inp, parts).where(F.col("chosen"))
    return csgo.cold_start_matchup(chosen, parts["profiles"], parts["h2h"])


def team_profile_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return lol.team_profile_mean(Inputs(spark, data_dir).distinct("lol_averaged"))


def matchup_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    resolved = resolve.resolve_substring(_names(inp, "lol"), inp.squads)
    profiles = lol.team_profile_mean(inp.distinct("lol_averaged"))
    return resolve.matchup_by_name(_game_offers(inp, "lol"), resolved, profiles,
                                   lol.SHARED, lol.MAIN_ONLY)


def offer_resolution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the offers whose names, pairs and odds lead to a score, to watch the name resolvers."""
    inp = Inputs(spark, data_dir)
    snapshots = inp.distinct("offer_snapshots")
    csgo_names = resolve.resolve_clean_name(_names(inp, "csgo"), inp.squads, _aliases(inp))
    asked = snapshots.where(F.col("game") == "csgo").select("team1", "team2").distinct()
    chosen = resolve.pair_candidates(asked.withColumn("offer_id", F.struct("team1", "team2")), csgo_names,
                                     _csgo_parts(inp)["profiles"]).where("chosen")
    dota_known = _dota_parts(inp)["profile"].select("team_id", F.lit(True).alias("known")).distinct()
    lol_known = lol.team_profile_mean(inp.distinct("lol_averaged")).select(
        F.col("name").alias("stored"), F.lit(True).alias("known"))
    found, known = F.col("team_id").isNotNull().alias("found"), F.coalesce("known", F.lit(False)).alias("known")
    names = csgo_names.select(F.lit("csgo").alias("game"), "name", (F.size("team_ids") > 0).alias("found"),
                              F.lit(False).alias("known")).union(
        resolve.resolve_word_key_fallback(_names(inp, "dota"), inp.squads).join(dota_known, "team_id", "left")
        .select(F.lit("dota"), "name", found, known)).union(
        resolve.resolve_substring(_names(inp, "lol"), inp.squads)
        .withColumn("stored", tx.normalize_name("team_name")).join(lol_known, "stored", "left")
        .select(F.lit("lol"), "name", found, known))
    offers = snapshots.select("game", "bookmaker", "team1", "team2",
                              odds.odds_usable(tx.parse_decimal("team_1_rate")).alias("usable"))
    return resolve.resolution_summary(offers, names, chosen.select(
        F.lit("csgo").alias("game"), "offer_id.team1", "offer_id.team2"))


def suggest_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most similar known team for every offered name that resolves to none."""
    inp = Inputs(spark, data_dir)
    keys = resolve.team_name_keys(inp.squads, _aliases(inp))
    unknown = [resolve.resolve_clean_name(_names(inp, "csgo"), inp.squads, _aliases(inp))
               .where(F.size("team_ids") == 0),
               resolve.resolve_word_key_fallback(_names(inp, "dota"), inp.squads).where("team_id is null"),
               resolve.resolve_substring(_names(inp, "lol"), inp.squads).where("team_id is null")]
    names = reduce(DataFrame.union, [rows.select(F.lit(game).alias("game"), "name")
                                     for game, rows in zip(GAMES, unknown)])
    offers_of = inp.distinct("offer_snapshots").select(
        "game", F.explode(F.array_distinct(F.array("team1", "team2"))).alias("name")) \
        .groupBy("game", "name").agg(F.count("*").alias("n_offers"))
    keyed = names.join(offers_of, ["game", "name"]).withColumn("clean_key", tx.strip_noise("name"))
    return similar.suggest_aliases(resolve.apply_aliases(keyed, _aliases(inp), "clean_key"), keys)


# ---------------------------------------------------------------- odds

def clean_offer_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    return odds.clean_offer_odds(Inputs(spark, data_dir).distinct("offer_snapshots"))


def split_offer_title(spark: SparkSession, data_dir: str) -> DataFrame:
    return odds.split_offer_title(Inputs(spark, data_dir).distinct("offer_snapshots"))


def odds_gap_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decisions against a stand-in probability made from the snapshot id,
    (snapshot_id mod 89 + 5) / 100, for checking the decision rule alone."""
    offers = odds.snapshot_offers(Inputs(spark, data_dir).distinct("offer_snapshots"))
    stand_in = (F.pmod(F.col("offer_id"), F.lit(89)) + F.lit(5)).cast("double") / F.lit(100.0)
    return odds.odds_gap_decision(offers, stand_in)


def decision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text report of the decisions, also written as CSV with a header."""
    report = odds.decision_report(odds_gap_decision(spark, data_dir))
    path = output_root(spark, data_dir) + "/decision_report_csv"
    # A missing value is a single space, which the writer would trim by default.
    report.write.mode("overwrite").option("header", True).option("ignoreLeadingWhiteSpace", False) \
        .option("ignoreTrailingWhiteSpace", False).csv(path)
    return report


def odds_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    return odds.odds_movement(Inputs(spark, data_dir).distinct("offer_snapshots"))


def upsert_latest_odds(spark: SparkSession, data_dir: str, batches: int = 3) -> DataFrame:
    """Merge all snapshots into the persistent current-odds table, in
    ``batches`` hash-split batches, and return the table."""
    snaps = Inputs(spark, data_dir).distinct("offer_snapshots")
    root = output_root(spark, data_dir) + "/current_odds"
    table = None
    for b in range(batches):
        part = snaps.where(F.pmod(F.xxhash64("snapshot_id"), F.lit(batches)) == b)
        table = current_odds.merge_batch(spark, root, part)
    return table


# ---------------------------------------------------------------- lol

def expand_packed_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return lol.expand_packed_stats(Inputs(spark, data_dir).distinct("lol_matchups"))


def pair_winrate_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return lol.pair_winrate_window(Inputs(spark, data_dir).distinct("lol_matchups"))


def lol_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return lol.lol_training_set(Inputs(spark, data_dir).distinct("lol_averaged"))


def build_lol_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the averaged LoL features, taken from strictly earlier days."""
    inp = Inputs(spark, data_dir)
    return sinks.replace_table(lol.build_averages(inp.distinct("lol_matchups"), inp.contests),
                               f"{output_root(spark, data_dir)}/tables/lol_averages")


def merge_feature_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return lol.merge_feature_versions(lol.parsed_matchups(inp.distinct("lol_matchups")),
                                      inp.distinct("lol_averaged"))


def lol_extended_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return lol.lol_extended_set(merge_feature_versions(spark, data_dir))


def drop_by_profile(spark: SparkSession, data_dir: str, profile: str = "predict") -> DataFrame:
    parsed = lol.parsed_matchups(Inputs(spark, data_dir).distinct("lol_matchups"))
    return lol.drop_by_profile(parsed, profile)


# ---------------------------------------------------------------- pages

DEFAULT_GAME = "csgo"


def _elements(spark: SparkSession, data_dir: str, layout: str | None = None) -> DataFrame:
    """Elements of all pages, or of those with one layout; others are then not parsed."""
    pages = read_table(spark, data_dir, "odds_pages")
    return page_elements(pages if layout is None else pages.where(F.col("layout") == layout))


def drop_invalid_tournaments(spark: SparkSession, data_dir: str) -> DataFrame:
    return offers.heading_flags(_elements(spark, data_dir)).select(
        "page_id", "heading_pos", "heading", "invalid")


def filter_game(spark: SparkSession, data_dir: str) -> DataFrame:
    return offers.heading_flags(_elements(spark, data_dir)).select(
        "page_id", "heading_pos", "heading", "game")


def filter_bet_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return offers.bet_types(_elements(spark, data_dir, "table"))


def route_special_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    return offers.special_markets(_elements(spark, data_dir, "table"))


def extract_first_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return offers.first_table_rows(_elements(spark, data_dir))


def extract_table_offers(spark: SparkSession, data_dir: str, game: str = DEFAULT_GAME) -> DataFrame:
    good, _ = offers.table_offers(_elements(spark, data_dir, "table"), game)
    return good


def extract_embedded_offers(spark: SparkSession, data_dir: str, game: str = DEFAULT_GAME) -> DataFrame:
    good, _ = offers.embedded_offers(_elements(spark, data_dir, "embedded"), game)
    return good


def last_offer_per_title(spark: SparkSession, data_dir: str) -> DataFrame:
    return offers.last_offer_per_title(_elements(spark, data_dir, "embedded"))


def pivot_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    return offers.pivot_odds(_elements(spark, data_dir, "embedded"))


# ---------------------------------------------------------------- models and decisions

def _tables(spark: SparkSession, data_dir: str) -> Tables:
    inp = Inputs(spark, data_dir)
    return Tables(inp.distinct, inp.raw)


def _scored_split(spark: SparkSession, data_dir: str, seed: int):
    """csgo feature rows labelled and split by match (train, test)."""
    rows = csgo.holdout_split(augment_cold_start(spark, data_dir), seed)
    labelled = M.labelled(rows, csgo.FEATURES, F.col("t1_winner"))
    return labelled.where(F.col("split") == "train"), labelled.where(F.col("split") == "test")


def train_forest(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    train, test = _scored_split(spark, data_dir, seed)
    return training.holdout_scores(train, test, csgo.FEATURES, seed)


def train_boosted(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    train, test = _scored_split(spark, data_dir, seed)
    return training.holdout_scores(train, test, csgo.FEATURES, seed, boosted=True)


def score_matchups(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Score the assembled csgo rows with the saved csgo model."""
    root = output_root(spark, data_dir)
    model = training.ensure_model(spark, _tables(spark, data_dir), root, "csgo", seed)
    rows = M.labelled(augment_cold_start(spark, data_dir), csgo.FEATURES, F.col("t1_winner"))
    return M.score(model, rows, ["match_id", "cold"]).select(
        "match_id", "cold", "p_win", "p_lose", "prediction")


def random_search(spark: SparkSession, data_dir: str, game: str = "csgo",
                  seed: int = DEFAULT_SEED) -> DataFrame:
    root = output_root(spark, data_dir)
    return training.search(spark, _tables(spark, data_dir), root, game, seed)


def search_by_game(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """All tried settings of the three games, to compare what suits each."""
    return training.search_by_game(spark, _tables(spark, data_dir), output_root(spark, data_dir), seed)


def saved_model_metrics(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Holdout metrics of the model that is saved now for each game."""
    return training.saved_model_metrics(spark, _tables(spark, data_dir), output_root(spark, data_dir), seed)


def feature_importance(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """What each game's saved model loses when one of its features is shuffled."""
    return training.feature_importance(spark, _tables(spark, data_dir), output_root(spark, data_dir), seed)


def refit_on_all(spark: SparkSession, data_dir: str, game: str = "csgo",
                 seed: int = DEFAULT_SEED) -> DataFrame:
    root = output_root(spark, data_dir)
    return training.refit_on_all(spark, _tables(spark, data_dir), root, game, seed)


def persist_model(spark: SparkSession, data_dir: str, game: str = "csgo",
                  seed: int = DEFAULT_SEED) -> DataFrame:
    """Save the game's model if absent, load it back and score its training rows
    with both copies; the two probabilities agree."""
    root = output_root(spark, data_dir)
    t = _tables(spark, data_dir)
    loaded = training.ensure_model(spark, t, root, game, seed)
    rows = training.training_table(spark, t, root, game, seed)
    return M.score(loaded, rows, ["key", "label"]).select(
        F.lit(game).alias("game"), "key", "label", "p_win", "prediction")


def train_and_evaluate(spark: SparkSession, data_dir: str, game: str = "csgo",
                       run_name: str = "run", seed: int = DEFAULT_SEED) -> DataFrame:
    root = output_root(spark, data_dir)
    return training.train_and_evaluate(spark, _tables(spark, data_dir), root, game, run_name, seed)


def run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The runs table after logging a csgo run named 'run_log'."""
    train_and_evaluate(spark, data_dir, "csgo", "run_log")
    return spark.read.parquet(training.runs_path(output_root(spark, data_dir)))


def _models(spark: SparkSession, data_dir: str, seed: int) -> dict:
    root = output_root(spark, data_dir)
    t = _tables(spark, data_dir)
    return {g: training.ensure_model(spark, t, root, g, seed) for g in GAMES}


def compare_odds(spark: SparkSession, data_dir: str, game: str = "csgo",
                 seed: int = DEFAULT_SEED) -> DataFrame:
    root = output_root(spark, data_dir)
    t = _tables(spark, data_dir)
    model = training.ensure_model(spark, t, root, game, seed)
    return compare.compare_odds(t, game, model)


def compare_all_games(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    root = output_root(spark, data_dir)
    t = _tables(spark, data_dir)
    return compare.compare_all_games(
        t, lambda game: training.ensure_model(spark, t, root, game, seed), root + "/decisions")


def recommend_from_pages(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """From captured pages to the matches where model and bookmaker disagree on the latest odds."""
    root, t = output_root(spark, data_dir), _tables(spark, data_dir)
    return recommend.recommend(t, read_table(spark, data_dir, "odds_pages"),
                               lambda game: training.ensure_model(spark, t, root, game, seed),
                               root + "/recommendations")


def backtest_decisions(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Who was nearer to the outcomes of settled offers, models of the time or the bookmakers."""
    return backtest.backtest(_tables(spark, data_dir), read_distinct(spark, data_dir, "settled_offers"), seed)


def settle_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The played series that each past offer was for, found by names and time."""
    inp = Inputs(spark, data_dir)
    return settled.settle_offers(inp.distinct("settled_offers"), inp.contests, inp.squads, _aliases(inp))


def _odds_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return sinks.replace_table(settled.odds_training_rows(inp.distinct("settled_offers"), inp.contests),
                               f"{output_root(spark, data_dir)}/tables/odds_training_set")


def odds_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write past offers with their odds, what was known at capture, and the outcome."""
    return _odds_training_table(spark, data_dir).drop("ended_at")


def model_against_odds(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Whether the teams' records predict anything that the odds don't already say."""
    return settled.model_against_odds(_odds_training_table(spark, data_dir), GAMES, seed)


def offer_status(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return reduce(DataFrame.unionByName, [games.offer_status(g, t) for g in GAMES])


def predict_named_teams(spark: SparkSession, data_dir: str, asked: DataFrame | None = None,
                        seed: int = DEFAULT_SEED) -> DataFrame:
    """Win probabilities for named teams; by default for every pair ever offered."""
    t = _tables(spark, data_dir)
    asked = t.raw("offer_snapshots") if asked is None else asked
    return compare.predict_named_teams(t, asked, _models(spark, data_dir, seed))


# ---------------------------------------------------------------- history capture and streams

def _history_paths(root: str, name: str) -> dict[str, str]:
    return {"history_path": f"{root}/{name}", "quarantine_path": f"{root}/{name}_quarantine",
            "staging_root": f"{root}/_staging"}


def capture_odds_history(spark: SparkSession, data_dir: str, game: str = DEFAULT_GAME) -> DataFrame:
    """Append the game's offers from all captured pages to the odds history."""
    root = output_root(spark, data_dir)
    paths = _history_paths(root, "odds_history")
    capture.capture(spark, read_table(spark, data_dir, "odds_pages"), game, **paths)
    return capture.history_of(spark, paths["history_path"], game)


def stream_odds_history(spark: SparkSession, data_dir: str, game: str = DEFAULT_GAME) -> DataFrame:
    """The odds history kept by a checkpointed stream over the captured pages."""
    root = output_root(spark, data_dir)
    pages = table_stream(spark, data_dir, "odds_pages")
    return stream_jobs.stream_odds_history(
        spark, pages, game, checkpoint=f"{root}/_streams/odds_history_{game}",
        **_history_paths(root, "odds_history_stream"))


def stream_decisions(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """The decision table kept by a checkpointed stream over offer snapshots."""
    root = output_root(spark, data_dir)
    snapshots = table_stream(spark, data_dir, "offer_snapshots")
    return stream_jobs.stream_decisions(
        spark, snapshots, _tables(spark, data_dir), _models(spark, data_dir, seed),
        f"{root}/decisions_stream", f"{root}/_static", f"{root}/_streams/decisions")


# ---------------------------------------------------------------- loaders and whole jobs

def load_contests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw contests: write the clean table (replacing it) and the
    quarantine of bad rows with their reason; return the clean table."""
    root = output_root(spark, data_dir)
    clean, bad = loaders.split_contests(read_table(spark, data_dir, "contests"))
    bad.write.mode("overwrite").parquet(f"{root}/quarantine/contests")
    return sinks.replace_table(clean, f"{root}/clean/contests")


def load_player_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct player lines of known matches; orphans quarantined."""
    root = output_root(spark, data_dir)
    clean, orphans = loaders.split_player_lines(read_table(spark, data_dir, "player_lines"),
                                                read_table(spark, data_dir, "contests"))
    orphans.write.mode("overwrite").parquet(f"{root}/quarantine/player_lines")
    return sinks.replace_table(clean, f"{root}/clean/player_lines")


def csgo_training_set(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Write the sampled csgo training table over validated raw tables."""
    root = output_root(spark, data_dir)
    out = games.csgo_training_set(read_table(spark, data_dir, "contests"),
                                  read_table(spark, data_dir, "player_lines"), seed)
    out["bad_contests"].write.mode("overwrite").parquet(f"{root}/quarantine/csgo_training_contests")
    out["orphan_lines"].write.mode("overwrite").parquet(f"{root}/quarantine/csgo_training_lines")
    return sinks.replace_table(out["table"], f"{root}/tables/csgo_training_set")


def _prior_form_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_contests = read_table(spark, data_dir, "contests")
    clean, _ = loaders.split_contests(raw_contests)
    lines, _ = loaders.split_player_lines(read_table(spark, data_dir, "player_lines"), raw_contests)
    return prior_form.prior_form_rows(clean, lines)


def prior_form_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the csgo training table whose features all come from earlier days."""
    return sinks.replace_table(_prior_form_rows(spark, data_dir).drop("day"),
                               f"{output_root(spark, data_dir)}/tables/prior_form_training_set")


def walk_forward_accuracy(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Per year, the accuracy of a csgo model fitted on earlier years, as in real use."""
    rows = M.labelled(_prior_form_rows(spark, data_dir), csgo.FEATURES, F.col("t1_winner")) \
        .withColumns({"key": F.col("match_id"), "year": F.year("day")}).drop("match_id", "day", "t1_winner")
    stored = sinks.replace_table(rows, f"{output_root(spark, data_dir)}/tables/walk_forward_rows")
    return training.walk_forward(spark, stored, csgo.FEATURES, seed)


def _clean_inputs(spark: SparkSession, data_dir: str, root: str, prefix: str):
    raw_contests = read_table(spark, data_dir, "contests")
    clean, bad = loaders.split_contests(raw_contests)
    lines, orphans = loaders.split_player_lines(read_table(spark, data_dir, "player_lines"), raw_contests)
    bad.write.mode("overwrite").parquet(f"{root}/quarantine/{prefix}_contests")
    orphans.write.mode("overwrite").parquet(f"{root}/quarantine/{prefix}_lines")
    return raw_contests, clean.drop("year"), lines


def dota_yearly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write dota team-year profiles and two-sided match rows from raw tables."""
    root = output_root(spark, data_dir)
    _, contests, lines = _clean_inputs(spark, data_dir, root, "dota_yearly")
    parts = games.dota_parts(contests, lines, read_distinct(spark, data_dir, "squads"))
    profile = sinks.replace_table(parts["profile"], f"{root}/tables/dota_team_year_profile")
    return sinks.replace_table(dota.team_vs_competitor(contests, profile), f"{root}/tables/dota_match_features")


def dota_series_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one dota feature row per series and team from raw tables."""
    root = output_root(spark, data_dir)
    raw_contests, contests, lines = _clean_inputs(spark, data_dir, root, "dota_series")
    known, unknown = loaders.split_series_results(read_table(spark, data_dir, "series_results"),
                                                  raw_contests)
    unknown.write.mode("overwrite").parquet(f"{root}/quarantine/series_results")
    parts = games.dota_parts(contests, lines, read_distinct(spark, data_dir, "squads"))
    outcome = dota.series_outcome(dota.series_games(known, contests))
    series = dota.reduce_games_to_series(outcome, parts["dated"])
    return sinks.replace_table(series, f"{root}/tables/dota_series_features")
