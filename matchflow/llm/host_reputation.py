"""Judge page addresses by fixed rules and by the reputation of their hosts.

A host with few labelled pages says little about itself, so its share of bad pages is
drawn towards that of its registered domain, the domain's towards its suffix, and the
suffix's towards all pages. Each step is a beta-binomial prior whose strength is
estimated from how much the groups of that level really differ. A host is blocked
only where even the lower bound of its share of bad pages exceeds a limit.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.session import ensure_checkpoint_dir


class Rule(NamedTuple):
    """A fixed verdict for a host with its subdomains and all paths that start with ``path``."""
    verdict: str
    host: str
    path: str


RULES = (Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"),
         Rule("block", "example.org", "/en/1"), Rule("allow", "com", "/fr/"),
         Rule("block", "com", "/de/"))
#: Labels that make a suffix of two parts with a country code, as in ``co.uk``.
SECOND_LEVEL = ("ac", "co", "com", "edu", "gov", "net", "org")
#: A host is blocked where its share of bad pages exceeds this at the lower bound.
MOST_BAD = 0.5
#: Distance of the bound from the mean in standard deviations: about 95 % on one side.
BOUND = 1.645
#: Strength of a prior, in pages: where groups do not differ, and where they share nothing.
STRONGEST, WEAKEST = 10_000.0, 1.0
#: A key with more than one in so many rows is joined by broadcast; there are fewer such keys.
HOT = 10_000

ADDED = ("host", "path", "rule", "verdict", "bad_share", "bad_share_from")


def address(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address; both empty for null or without ``://``."""
    def group(n: int) -> Column:
        return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", n), F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(group(1), upper, upper.lower()), group(2)


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for r in sorted(rules, key=lambda r: (len(r.host + r.path), len(r.host))):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"),
                                      F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def _domains(host: Column) -> tuple[Column, Column]:
    """Registered domain and suffix of a host; a number address is a domain without suffix."""
    labels = F.split(F.regexp_replace(host, r"^.*@|:\d*$", ""), r"\.")
    country = (F.length(F.get(labels, F.size(labels) - 1)) == 2) \
        & F.coalesce(F.get(labels, F.size(labels) - 2).isin(*SECOND_LEVEL), F.lit(False))
    parts = F.when(country, F.lit(2)).otherwise(F.lit(1))

    def last(n: Column) -> Column:
        n = F.least(n, F.size(labels))
        return F.array_join(F.slice(labels, -n, n), ".")
    number = host.rlike(r"^[\d.]+(:\d*)?$|\]")
    return F.when(number, host).otherwise(last(parts + 1)), F.when(number, F.lit("")).otherwise(last(parts))


def join_by_key(rows: DataFrame, table: DataFrame, key: str, count: str) -> DataFrame:
    """``rows`` joined to ``table``, which has each key once, with the number of its rows.

    The rows of the few very common keys stay where they are and meet their part of the
    table by broadcast, so no task receives a whole common key. ``table`` should be stored.
    """
    total = table.agg(F.sum(count)).first()[0] or 0
    common = F.col(count) * HOT > total
    few = F.broadcast(table.where(common).drop(count))
    return rows.join(few, key).unionByName(
        rows.join(few.select(key), key, "left_anti").join(table.where(~common).drop(count), key))


def _strength(groups: DataFrame) -> float:
    """Pages that a parent's share counts for, from the groups' spread around it (by moments).

    ``groups`` has pages ``n``, bad pages ``bad`` and the parent's share ``prior``.
    """
    spread = F.col("prior") * (1 - F.col("prior"))
    found = groups.where("n > 0").agg(
        F.sum(F.pow(F.col("bad") - F.col("n") * F.col("prior"), 2) / F.col("n") - spread).alias("over"),
        F.sum((F.col("n") - 1) * spread).alias("scale")).first()
    if not found["scale"] or found["over"] <= 0:
        return STRONGEST
    return min(STRONGEST, max(WEAKEST, found["scale"] / found["over"] - 1))


def _drawn(groups: DataFrame, name: str) -> DataFrame:
    """``groups`` with their own share of bad pages, drawn towards ``prior``, as ``name``."""
    strength = _strength(groups)
    return groups.withColumns({"strength": F.lit(strength), name: (
        F.col("bad") + strength * F.col("prior")) / (F.col("n") + strength)})


def host_reputations(pages: DataFrame) -> DataFrame:
    """``host``, ``pages``, and the mean and lower bound of its share of bad pages.

    ``pages`` has one row per page with ``host`` and ``bad``: true or false for a labelled
    page, else null. Every host gets a row; one without labels takes its domain's share.
    """
    domain, suffix = _domains(F.col("host"))
    hosts = pages.groupBy("host").agg(
        F.count("*").alias("pages"), F.count("bad").alias("n"), F.count_if("bad").alias("bad")) \
        .withColumns({"domain": domain, "suffix": suffix}).checkpoint()
    sums = [F.sum("n").alias("n"), F.sum("bad").alias("bad")]
    domains = hosts.groupBy("domain", "suffix").agg(*sums, F.count("*").alias("hosts")).checkpoint()
    suffixes = domains.groupBy("suffix").agg(*sums, F.count("*").alias("domains")).checkpoint()
    n, bad = suffixes.agg(*sums).first()
    overall = ((bad or 0) + 1) / ((n or 0) + 2)
    drawn = _drawn(suffixes.withColumn("prior", F.lit(overall)), "share").checkpoint()
    domains = join_by_key(domains, drawn.select("suffix", "domains", F.col("share").alias("prior")),
                          "suffix", "domains").checkpoint()
    drawn = _drawn(domains, "share").checkpoint()
    hosts = join_by_key(hosts, drawn.select("domain", "hosts", F.col("share").alias("prior")),
                        "domain", "hosts").checkpoint()
    weight = F.col("n") + F.col("strength")
    deviation = F.sqrt(F.col("share") * (1 - F.col("share")) / (weight + 1))
    return _drawn(hosts, "share").select(
        "host", "pages", F.col("share").alias("bad_share"),
        F.greatest(F.lit(0.0), F.col("share") - BOUND * deviation).alias("bad_share_from"))


def judged_pages(pages: DataFrame, rules: Sequence[Rule] = RULES, most_bad: float = MOST_BAD,
                 url: str = "url", bad: str = "bad") -> DataFrame:
    """``pages`` with a verdict for every address.

    ``bad`` tells for labelled pages whether they are bad, and is null for all others.
    Added columns, which replace input columns of the same name: ``host`` and ``path``;
    ``rule``, the longest fixed rule that fits (null if none); ``verdict``, the rule's,
    else ``block`` where ``bad_share_from``, the lower bound of the host's ``bad_share``,
    exceeds ``most_bad``, else ``allow``. Null addresses and those without ``://`` share
    the empty host. Repeated rows count as pages of their own and are judged alike;
    without any label all hosts share one estimate of a half and none is blocked.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    host, path = address(F.col(f"`{url}`"))
    kept = [c for c in pages.columns if c not in ADDED]
    # Input columns travel in one struct, so that none can clash with those of the tables joined.
    split = pages.select(F.struct(*[f"`{c}`" for c in pages.columns]).alias("row"),
                         host.alias("host"), path.alias("path"))
    table = host_reputations(pages.select(host.alias("host"), F.col(f"`{bad}`").alias("bad"))).checkpoint()
    joined = join_by_key(split, table, "host", "pages").withColumn(
        "fixed", longest_rule(F.col("host"), F.col("path"), rules))
    by_host = F.when(F.col("bad_share_from") > most_bad, F.lit("block")).otherwise(F.lit("allow"))
    return joined.select(*[F.col(f"row.`{c}`").alias(c) for c in kept], "host", "path", "fixed.rule",
                         F.coalesce("fixed.verdict", by_host).alias("verdict"), "bad_share", "bad_share_from")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the address of every stored page.

    A page counts as labelled where its path ends in the number of a labelled document:
    that of the document taken from it. It is bad if the document is of low quality or toxic.
    """
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").groupBy("doc_id").agg(
        F.bool_or((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    number = F.expr("try_cast(regexp_extract(path, '([0-9]+)[^0-9/]*/?$', 1) as bigint)")
    # Pages without a number keep apart by their ids instead of meeting in one task.
    named = pages.withColumn("path", address(F.col("url"))[1]).withColumn(
        "doc_id", F.coalesce(number, -1 - F.abs(F.xxhash64("page_id", "url"))))
    return judged_pages(named.join(labels, "doc_id", "left").select("page_id", "url", "bad")).select(
        "page_id", "host", "path", "rule", "verdict", "bad_share", "bad_share_from")
