"""Mix sources to target weights, with no source repeated beyond a limit.

Every source may supply at most ``max_epochs`` times its own words. The targets
follow the weights up to that limit, and what a limited source cannot supply
goes to the others in proportion to their weights: water poured into vessels
whose width is the weight and whose height is limited. One pass over the small
table of sources finds the common water level.

What a target asks for beyond whole repetitions of the source is filled with
whole documents in a seeded order. Only the one at which the target is reached
is taken in part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchflow.session import ensure_checkpoint_dir

SPACE = r"\x20\x09-\x0D"
WEIGHTS = (1.0, 2.0, 3.0)
MAX_EPOCHS = 3.0
#: Most sources for which the table of targets goes to every task.
BROADCAST_SOURCES = 100_000
#: Bits of the seeded order that divide a source into slices. Only one slice is put in order.
SLICE_BITS = 12


def word_count(text: Column) -> Column:
    """Number of words, runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACE}]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """``source``, ``source_size`` and ``target`` words of each source in ``sizes``.

    ``sizes`` has ``source`` and ``size`` per document. Sources in code point
    order, null last, take the weights in turn. The targets add up to all words
    unless every source reaches its limit.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    ranked = per_source.select(
        "source", "source_size", (F.col("source_size") * F.lit(max_epochs)).alias("limit"),
        F.element_at(F.array(*map(F.lit, weights)), turn + 1).alias("weight"))
    # Sources fill up in the order of limit / weight. Were all before a source full, the rest
    # would share this level; the true level is the highest of these.
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    total = Window.partitionBy()
    left = F.sum("source_size").over(total) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    width = F.sum("weight").over(total) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = ranked.withColumn("level", left / width)
    level = F.max("level").over(total)
    return levels.select("source", "source_size",
                         F.least("limit", level * F.col("weight")).alias("target"))


def _order(seed: int) -> Column:
    """The place of a document in the seeded order; repeated rows share theirs."""
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def _slice(seed: int) -> Column:
    return F.shiftright(_order(seed), 64 - SLICE_BITS)


def _small(table: DataFrame) -> DataFrame:
    """A stored table of one row per source, sent to every task unless it is large."""
    table = table.withColumnRenamed("source", "_source").checkpoint()
    return F.broadcast(table) if table.count() <= BROADCAST_SOURCES else table


def _fills(before: Column, more: Column, wanted: Column) -> Column:
    """Whether ``wanted`` words are reached within the ``more`` words after those ``before``."""
    return (before <= wanted) & (wanted < before + more)


def _sources(docs: DataFrame, weights: tuple[float, ...], max_epochs: float, seed: int) -> DataFrame:
    """Per source: size, target, ``_whole`` repetitions, and where one more of them ends.

    Documents before ``_cut`` in the seeded order are taken once more, the one at
    ``_cut`` with ``_part`` of its words.
    """
    slices = docs.groupBy("source", _slice(seed).alias("_slice")) \
        .agg(F.sum(word_count(F.col("text"))).alias("size")).checkpoint()
    goal = F.floor(F.round("target", 3))
    targets = source_targets(slices.select("source", "size"), weights, max_epochs) \
        .withColumn("_whole", F.floor(goal / F.greatest("source_size", F.lit(1)))) \
        .withColumn("_more", goal - F.col("_whole") * F.col("source_size"))
    upto = Window.partitionBy("source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    placed = slices.withColumn("_before", F.coalesce(F.sum("size").over(upto), F.lit(0)))
    targets = _small(targets)
    last = _small(placed.join(targets, F.col("source").eqNullSafe(F.col("_source")))
                  .where(_fills(F.col("_before"), F.col("size"), F.col("_more")))
                  .select("source", F.col("_slice").alias("_last"),
                          (F.col("_more") - F.col("_before")).alias("_rest")))
    inside = docs.select("source", "text", _order(seed).alias("_cut"), _slice(seed).alias("_slice")) \
        .join(last, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_slice") == F.col("_last"))) \
        .groupBy("source", "_cut", "_rest") \
        .agg(F.sum(word_count(F.col("text"))).alias("size"), F.count("*").alias("rows"))
    upto = Window.partitionBy("source").orderBy("_cut").rowsBetween(Window.unboundedPreceding, -1)
    cut = inside.withColumn("_before", F.coalesce(F.sum("size").over(upto), F.lit(0))) \
        .where(_fills(F.col("_before"), F.col("size"), F.col("_rest"))) \
        .select("source", "_cut", F.floor((F.col("_rest") - F.col("_before")) / F.col("rows")).alias("_part"))
    return _small(targets.join(cut, F.col("source").eqNullSafe(F.col("_source")), "left")
                  .drop("source", "_more").withColumnRenamed("_source", "source"))


def share_of_mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                 max_epochs: float = MAX_EPOCHS, seed: int = 0) -> DataFrame:
    """``docs`` with the number of words the mix takes of each document.

    ``docs`` has ``doc_id``, ``source`` and ``text``. A source's ratio of target
    to size, say 2.3, means two whole repetitions of each document and a third of
    so many documents, in a seeded order, that they make up three tenths of the
    source. The document at which the target is reached gives part of its words,
    so every source meets its target. Seed and documents decide alone: reruns
    agree, and repeated rows are taken alike.

    Added columns: ``size``, ``source_size``, ``target`` (of the source) and
    ``taken``; they replace input columns of the same name. Null and empty texts
    have size 0 and take nothing. A null source is a source of its own.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sources = _sources(docs, weights, max_epochs, seed)
    own = [c for c in docs.columns if c not in ("size", "source_size", "target", "taken")]
    joined = docs.select(*[f"`{c}`" for c in own], word_count(F.col("text")).alias("size")) \
        .join(sources, F.col("source").eqNullSafe(F.col("_source")))
    once_more = F.coalesce(_order(seed) < F.col("_cut"), F.lit(False)).cast("long")
    part = F.when(_order(seed) == F.col("_cut"), F.least("size", "_part")).otherwise(F.lit(0))
    taken = F.col("size") * (F.col("_whole") + once_more) + part
    return joined.withColumn("taken", taken.cast("long")).drop("_source", "_whole", "_cut", "_part")


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                    max_epochs: float = MAX_EPOCHS, seed: int = 0) -> DataFrame:
    """The mix itself: every document once per repetition, the last one perhaps in part.

    Columns are those of ``docs`` and ``repetition``, counted from 0. A partial
    repetition, one document of a source at most, holds consecutive words from a
    seeded place in the text, with the white space before them.
    """
    others = [c for c in docs.columns if c not in ("text", "repetition")]
    shares = share_of_mix(docs.select("doc_id", "source", "text", F.struct(*[f"`{c}`" for c in others])
                                      .alias("_others")), weights, max_epochs, seed)
    copies = shares.where("taken > 0").withColumn(
        "repetition", F.explode(F.sequence(F.lit(0), F.ceil(F.expr("taken / size")).cast("int") - 1)))
    words = F.least("size", F.col("taken") - F.col("repetition") * F.col("size")).cast("int")
    pieces = F.regexp_extract_all("text", F.lit(f"[{SPACE}]*[^{SPACE}]+"), F.lit(0))
    start = F.pmod(_order(seed), F.col("size") - words + 1).cast("int") + 1
    cut = F.when(words < F.col("size"), F.array_join(F.slice(pieces, start, words), "")) \
        .otherwise(F.col("text"))
    return copies.select(*[cut.alias(c) if c == "text" else F.col(f"_others.`{c}`").alias(c)
                           for c in docs.columns if c != "repetition"], "repetition")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of the corpus takes of every document, with its source's target."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", "text")
    return share_of_mix(docs).select("doc_id", "size", "source_size", "target", "taken")
