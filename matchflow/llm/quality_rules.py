"""Rule-based quality filter with a likelihood ratio of hashed n-grams.

Two multinomial models of character n-grams, one of trusted documents and one of the
raw corpus, are counted in one pass. A document's verdict is the mean log ratio
of its n-grams under the two: text that reads like the trusted part scores near
or above zero, symbol runs, tables and shouting score below. Everything is built
from DataFrame functions; the models are ``BUCKETS`` numbers each, whatever the
size of the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = r"\x20\x09-\x0D"
SYMBOLS = r"[#*$%&|<>]"
CODE = r"[(){}\[\];=_+/\\]"
NGRAM_CHARS = 3
#: Counters that n-grams are hashed to; bounds the model that every task holds.
BUCKETS = 1 << 14
#: Documents whose mean log ratio per n-gram is lower are rejected.
THRESHOLD = -0.4
MIN_WORDS = 50


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """Number of words in 3-word windows that occur twice or more in the array ``words``."""
    def triples(one: Column) -> Column:
        pairs = F.zip_with(one, F.slice(one, F.lit(2), F.size(one)), lambda a, b: F.xxhash64(a, b))
        threes = F.zip_with(pairs, F.slice(one, F.lit(3), F.size(one)), lambda a, b: F.xxhash64(a, b))
        return F.slice(threes, F.lit(1), F.greatest(F.size(one) - 2, F.lit(0)))

    hashes = _let(F.transform(words, lambda w: F.xxhash64(w)), triples)

    def total(starts: Column) -> Column:
        # Each repeated window adds the words up to the next one, three at most.
        return F.aggregate(F.zip_with(starts, F.slice(starts, F.lit(2), F.size(starts)),
                                      lambda a, b: F.least(F.lit(3), F.coalesce(b - a, F.lit(3)))),
                           F.lit(0).cast("long"), lambda n, more: n + more)

    def by_value(found: Column, twice: Column) -> Column:
        return F.filter(F.transform(found, lambda h, i: F.when(F.array_contains(twice, h), i)),
                        lambda i: i.isNotNull())

    def by_sorting(found: Column) -> Column:
        placed = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        equal = _let(placed, lambda s: F.filter(F.flatten(F.zip_with(
            s, F.slice(s, F.lit(2), F.size(s)),
            lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(
                F.array(F.lit(None).cast("int"))))), lambda i: i.isNotNull()))
        return F.sort_array(F.array_distinct(equal))

    def count(found: Column) -> Column:
        twice = _let(F.sort_array(found), lambda s: F.array_distinct(F.filter(
            s, lambda h, i: h == F.get(s, i + 1))))
        return _let(twice, lambda t: F.when(F.size(t) == 0, F.lit(0).cast("long")).otherwise(
            _let(F.when(F.size(t) <= 32, by_value(found, t)).otherwise(by_sorting(found)), total)))

    return _let(hashes, count)


def _counts(text: Column, words: Column) -> dict[str, Column]:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    long = F.lit(0).cast("long")
    return {
        "n_words": F.size(words).cast("long"),
        "word_chars": F.aggregate(words, long, lambda n, w: n + F.length(w)),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
        "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_words(words),
    }


RESULTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
           "log_ratio", "kept")


def _ngrams(text: Column) -> Column:
    """All character n-grams of the text, one from every position: they overlap."""
    return F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{NGRAM_CHARS}}}))"), F.lit(1))


def _bucket(gram: Column) -> Column:
    return F.pmod(F.xxhash64(gram), F.lit(BUCKETS)).cast("int")


def _trusted(text: Column) -> Column:
    """Whether a text looks like plain running text: the target of the model."""
    return ((F.length(text) >= 5 * MIN_WORDS)
            & (F.regexp_count(text, F.lit(SYMBOLS)) * 100 <= F.length(text))
            & (F.regexp_count(text, F.lit(CODE)) * 20 <= F.length(text))
            & (F.regexp_count(text, F.lit(r"\p{Lu}")) * 6 <= F.length(text)))


def ngram_log_ratios(texts: DataFrame) -> list[float]:
    """Log ratio of trusted to raw frequency for each of the ``BUCKETS`` n-gram buckets.

    ``texts`` has ``text`` and the flag ``trusted`` per document. Every n-gram
    of every document is counted, one more in each bucket of both models.
    """
    grams = texts.select("trusted", F.explode(_ngrams(F.col("text"))).alias("gram"))
    counted = grams.groupBy(_bucket(F.col("gram")).alias("bucket")).agg(
        F.count("*").alias("raw"), F.count_if("trusted").alias("target"))
    seen = {r["bucket"]: (r["raw"], r["target"]) for r in counted.collect()}
    raw, target = (sum(n[k] for n in seen.values()) + BUCKETS for k in (0, 1))
    return [math.log((t + 1) / target) - math.log((r + 1) / raw)
            for r, t in (seen.get(b, (0, 0)) for b in range(BUCKETS))]


def judged(docs: DataFrame, threshold: float = THRESHOLD, text: str = "text") -> DataFrame:
    """``docs`` with counts and a verdict for every document.

    Added columns, which replace input columns of the same name: ``n_words``;
    ``word_chars``, their characters; ``n_symbols``; ``n_dup_lines``, lines
    equal to an earlier one; ``n_repeat_words``, words in repeated 3-word
    windows; ``base_failed``, fewer than 50 words or more than half of them
    repeated; ``log_ratio``, the mean over its n-grams; ``kept``. Null and empty
    texts have no words and fail; without an n-gram ``log_ratio`` is null and
    rejects nothing. Repeated rows are
    judged alike.
    """
    plain = docs.select(*[f"`{c}`" for c in docs.columns if c not in RESULTS])
    content = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    split = plain.withColumn("_words", F.regexp_extract_all(content, F.lit(f"[^{SPACE}]+"), F.lit(0)))
    counted = split.withColumns(_counts(content, F.col("_words"))).withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS)
        | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50))
    weights = ngram_log_ratios(plain.select(content.alias("text"), _trusted(content).alias("trusted")))
    table = F.split(F.lit(",".join(f"{w:.4f}" for w in weights)), ",").cast("array<double>")
    mean = _let(_ngrams(content), lambda grams: F.try_divide(F.aggregate(
        grams, F.lit(0.0), lambda s, g: s + F.get(table, _bucket(g))), F.size(grams)))
    return counted.withColumn("log_ratio", mean).withColumn(
        "kept", ~F.col("base_failed") & (F.coalesce("log_ratio", F.lit(0.0)) >= threshold)) \
        .drop("_words")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, log ratio and verdict of every document of the corpus."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return judged(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                               "n_repeat_words", "base_failed", "kept", "log_ratio")
