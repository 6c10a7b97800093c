"""Documents with nearly the same word shingles, by an exact partition join.

Two sets whose Jaccard similarity reaches the threshold differ in few shingles.
Shingles are hashed to more segments than can differ, so at least one segment
holds the same shingles in both sets; documents meet by the hashes of their
segments' contents and nothing is missed. The number of segments follows the
set's size band. Small sets would have segments of one or two shingles that half
the corpus shares, so where it costs less they get half as many segments, and a
segment also meets those that lack one of its shingles.

Equal sets are one node from the start. Documents that meet are first compared
with a few nodes of their group; only what is still apart then is compared in
full. Sketches of the sets rule out most pairs beforehand. So a group of a
million copies costs some million comparisons, not their square.

Segment hashes take more room than the texts, so they are shuffled in ``PASSES``
passes, each with its share of the hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cached_property, lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.llm import exchange
from matchflow.llm import textarrays as ta
from matchflow.llm.components import components
from matchflow.session import ensure_checkpoint_dir

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
SKETCH_WORDS = 4
#: Different nodes that a group is compared with in each round; 0 compares all that is still apart.
HUBS = (1, 8, 0)
#: Bytes of a key that are shuffled. Keys that agree by chance only cost a comparison.
KEY_BYTES = 6
PASSES = 3
#: Text bytes handled at once. Hashing takes some fifty times as much memory.
SLICE_BYTES = 1 << 20


class Band:
    """How sets of ``low`` to ``high`` shingles, and their partners, are split into segments."""

    def __init__(self, number: int, low: int, high: int, percent: int):
        self.number, self.low, self.high = number, low, high
        differ = high * (100 - percent) // percent
        # Segments empty in both sets prove nothing. Allow for as many as a set is likely to
        # have; a set with more also meets others by its empty segments.
        segments, spare = differ + 1, 0
        for _ in range(20):
            empty = segments * math.exp(-low / segments)
            spare = math.ceil(empty + 3 * math.sqrt(empty))
            segments = differ + 1 + spare
        weak = segments * sum(math.exp(-low / segments) * (low / segments) ** k / math.factorial(k)
                              for k in (0, 1, 2))
        halves = differ // 2 + 1
        self.deletions = halves + high < segments + 8 * weak
        self.segments, self.spare = (halves, 0) if self.deletions else (segments, spare)

    @cached_property
    def salt(self) -> np.ndarray:
        """What tells equal contents of different segments apart."""
        return ta.mixed(np.arange(self.segments, dtype=np.uint64) + np.uint64(self.number << 40))


@lru_cache(maxsize=8)
def bands(percent: int, largest: int = 1 << 34) -> tuple[Band, ...]:
    """Size bands from 1 upwards, each reaching over two steps of the size ratio allowed."""
    found, low = [], 1
    while low <= largest:
        high = max(low, low * 10_000 // (percent * percent) - 1)
        found.append(Band(len(found), low, high, percent))
        low = high + 1
    return tuple(found)


def segment_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Hashes by which a set (sorted, distinct) meets all sets similar to it, besides equal ones."""
    table = bands(percent)
    size = len(shingles)
    least = -(-size * percent // 100)
    keys = [np.zeros(0, np.uint64)]
    values = ta.mixed(shingles + np.uint64(1))
    for band in table[_band_of(least, percent):_band_of(size, percent) + 1]:
        of = ((shingles >> np.uint64(32)) * np.uint64(band.segments) >> np.uint64(32)).astype(np.int64)
        at = np.flatnonzero(np.diff(of, prepend=-1))  # sorted shingles have sorted segments
        full = of[at]
        content = np.add.reduceat(values, at)
        salt = band.salt
        keys.append(ta.mixed(content ^ salt[full]))
        if band.deletions:
            keys.append(ta.mixed((content[np.searchsorted(full, of)] - values) ^ salt[of]))
        if band.segments - len(full) > band.spare or band.deletions:
            keys.append(ta.mixed(np.delete(salt, full)))
    return np.concatenate(keys)


def _band_of(size: int, percent: int) -> int:
    return int(np.searchsorted(_lows(percent), size, side="right")) - 1


@lru_cache(maxsize=8)
def _lows(percent: int) -> np.ndarray:
    return np.array([b.low for b in bands(percent)])


def shingle_sets(column: pa.Array, words_each: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; of all its words if they are fewer."""
    data, offsets = ta.flat(column)
    data = ta.LOWER[data]
    starts, ends, first = ta.word_spans(data, offsets, ta.NOT_SPACE)
    hashes = ta.SpanHasher(ta.span_hashes(data, starts, ends))
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        at = np.arange(a, max(b - words_each, a) + 1 if b > a else a)
        found = np.sort(hashes(at, np.minimum(at + words_each, b)))
        sets.append(found[np.concatenate([[True], found[1:] != found[:-1]])[:len(found)]])
    return sets


def _set_id(shingles: np.ndarray) -> int:
    total = np.add.reduce(ta.mixed(shingles), dtype=np.uint64)
    return int(ta.mixed(np.array([total + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def _sketch(shingles: np.ndarray) -> list[int]:
    """256 parities: two sets differ in at least as many shingles as in these bits."""
    odd = np.bincount((shingles & np.uint64(255)).astype(np.int64), minlength=256) & 1
    return np.packbits(odd.astype(bool)).view(np.int64).tolist()


def _parities(shingles: np.ndarray) -> bytes:
    """A sketch that grows with the set: at least one bit for every shingle, a power of two."""
    size = max(64, 1 << len(shingles).bit_length())
    odd = np.bincount((shingles >> np.uint64(8) & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(odd.astype(bool)).tobytes()


def _least_difference(x: pa.Scalar, y: pa.Scalar) -> int:
    """In how many shingles two sets differ at least, by their parities."""
    x, y = sorted((np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y)), key=len)
    while len(y) > len(x):
        y = y[:len(y) // 2] ^ y[len(y) // 2:]
    return int(np.bitwise_count(x ^ y).sum())


def described(docs: DataFrame, words_each: int) -> DataFrame:
    """``doc_id`` with ``n_shingles``, the id ``node`` of its set (null if empty) and two sketches."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.slices(batches, "text", SLICE_BYTES):
            sets = shingle_sets(batch.column("text"), words_each)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([_set_id(s) if len(s) else None for s in sets], pa.int64()),
                 pa.array([_sketch(s) for s in sets], pa.list_(pa.int64())),
                 pa.array([_parities(s) for s in sets], pa.binary())],
                ["doc_id", "n_shingles", "node", "sketch", "parities"])
    return docs.select("doc_id", "text").mapInArrow(
        describe, "doc_id long, n_shingles long, node long, sketch array<long>, parities binary")


def meetings(docs: DataFrame, words_each: int, percent: int) -> DataFrame:
    """Groups of different sets that meet by a key: ``group``, ``node``, every group once.

    Near copies meet by hundreds of keys, most of them shared by just the same
    sets. Such keys become one group before anything is stored.
    """
    spark = docs.sparkSession
    parts = exchange.shuffle_parts(spark)

    def emit(turn: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in ta.slices(batches, "text", SLICE_BYTES):
                sets = {_set_id(s): s for s in shingle_sets(batch.column("text"), words_each) if len(s)}
                keys = [segment_keys(s, percent) for s in sets.values()]
                keys = [k[k % np.uint64(PASSES) == turn] for k in keys]
                if keys:
                    nodes = np.repeat(np.array(list(sets), np.int64), [len(k) for k in keys])
                    keys = np.concatenate(keys)
                    short = keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES]
                    yield exchange.deal(keys, parts, key=short, node=nodes)
        return run

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = exchange.gather(batches, key=np.uint8, node=np.int64)
        key = np.zeros((len(got["node"]), 8), np.uint8)
        key[:, :KEY_BYTES] = got["key"].reshape(-1, KEY_BYTES)
        key = key.view("<u8").ravel()
        order = np.lexsort((got["node"], key))
        key, node = key[order], got["node"][order]
        if len(key) < 2:
            return
        new = np.concatenate([[True], (key[1:] != key[:-1]) | (node[1:] != node[:-1])])
        key, node = key[new], node[new]
        at = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        size = np.diff(np.append(at, len(key)))
        group = ta.mixed(np.add.reduceat(ta.mixed(node.view(np.uint64)), at) + size.astype(np.uint64))
        chosen = np.zeros(len(at), bool)
        chosen[np.unique(group, return_index=True)[1]] = True
        chosen &= size > 1
        group, node = np.repeat(group[chosen], size[chosen]).view(np.int64), node[np.repeat(chosen, size)]
        for start in range(0, len(node), 100_000):
            rows = slice(start, start + 100_000)
            yield pa.RecordBatch.from_arrays([pa.array(group[rows]), pa.array(node[rows])],
                                             ["group", "node"])

    found = []
    for turn in range(PASSES):
        dealt = docs.select("text").mapInArrow(emit(turn), exchange.dealt_schema("key", "node"))
        found.append(exchange.by_part(dealt, parts).mapInArrow(meet, "group long, node long")
                     .distinct().checkpoint())
        del dealt
        exchange.release_shuffles(spark)
    return reduce(DataFrame.union, found).distinct()


def similar(pairs: DataFrame, docs: DataFrame, sets: DataFrame, words_each: int,
            percent: int) -> DataFrame:
    """The pairs of nodes ``a``, ``b`` whose sets reach the similarity, counted exactly."""
    used = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    one_each = sets.join(used, "node").groupBy("node").agg(F.min("doc_id").alias("doc_id"))

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.slices(batches, "text", SLICE_BYTES):
            found = shingle_sets(batch.column("text"), words_each)
            yield pa.RecordBatch.from_arrays(
                [pa.array([_set_id(s) for s in found], pa.int64()),
                 pa.array([s.tobytes() for s in found], pa.binary())], ["node", "shingles"])

    full = docs.join(one_each.select("doc_id"), "doc_id", "left_semi").select("text") \
        .mapInArrow(expand, "node long, shingles binary").dropDuplicates(["node"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
                both = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    sides = pairs.join(full.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a") \
        .join(full.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b")
    return sides.select("a", "b", "x", "y").mapInArrow(verify, "a long, b long")


def _hub_pairs(apart: DataFrame, hubs: int, small: DataFrame) -> DataFrame:
    """Each node ``p`` with up to ``hubs`` nodes ``q`` of each of its groups, every pair once.

    Sizes and sketches join the distinct pairs, so they are not shuffled for every group.
    """
    drawn = [F.xxhash64("node", F.lit(hubs), F.lit(n)) for n in range(hubs)]
    some = apart.groupBy("group").agg(*[F.min_by(c, draw).alias(f"{c}{n}") for n, draw in enumerate(drawn)
                                        for c in ("node", "component")])
    some = some.select("group", F.explode(F.array_distinct(F.array(*[
        F.struct(F.col(f"node{n}").alias("node"), F.col(f"component{n}").alias("component"))
        for n in range(hubs)]))).alias("hub"))
    pairs = apart.join(some, "group").where("component <> hub.component") \
        .select(F.greatest("node", "hub.node").alias("a"), F.least("node", "hub.node").alias("b")).distinct()
    return pairs.join(small.alias("p"), F.col("a") == F.col("p.node")) \
        .join(small.alias("q"), F.col("b") == F.col("q.node"))


def _all_pairs(apart: DataFrame, small: DataFrame) -> DataFrame:
    """All nodes ``p`` and ``q`` that share a group and are not connected yet."""
    apart = apart.join(small, "node")
    return apart.alias("p").join(apart.alias("q"), (F.col("p.group") == F.col("q.group"))
                                 & (F.col("p.component") < F.col("q.component")))


def _still_apart(met: DataFrame, joined: DataFrame) -> DataFrame:
    """The groups whose nodes are in several components; of two nodes, all is known by then."""
    now = met.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    several = now.groupBy("group").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                       F.count("*").alias("nodes")) \
        .where("low < high and nodes > 2").select("group")
    return now.join(several, "group")


def _may_link(percent: int) -> Column:
    """Whether sizes and sketches of two sets allow the similarity."""
    bits = [F.bit_count(F.col("p.sketch")[i].bitwiseXOR(F.col("q.sketch")[i]))
            for i in range(SKETCH_WORDS)]
    small, large = (f("p.n_shingles", "q.n_shingles") for f in (F.least, F.greatest))
    return (small * 100 >= large * percent) & \
        (sum(bits[1:], bits[0]) * (100 + percent) <= (small + large) * (100 - percent))


def _closer(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose finer sketches allow the similarity too.

    The short sketches say little about long texts. These do, at a fiftieth of the text's size.
    """
    fine = sets.groupBy("node").agg(F.first("n_shingles").alias("n"), F.first("parities").alias("bits"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = batch.column("both").to_numpy()
            least = np.array([_least_difference(x, y) for x, y in zip(batch.column("x"), batch.column("y"))],
                             np.int64)
            yield batch.select(["a", "b"]).filter(pa.array(least * (100 + percent) <= both * (100 - percent)))

    one = fine.select(F.col("node").alias("a"), F.col("n").alias("m"), F.col("bits").alias("x"))
    other = fine.select(F.col("node").alias("b"), "n", F.col("bits").alias("y"))
    sides = pairs.join(one, "a").join(other, "b")
    return sides.select("a", "b", (F.col("m") + F.col("n")).alias("both"), "x", "y") \
        .mapInArrow(compare, "a long, b long")


def _links(apart: DataFrame, hubs: int, small: DataFrame, docs: DataFrame, sets: DataFrame,
           words_each: int, percent: int) -> DataFrame:
    """The links ``a``, ``b`` found in one round, stored.

    No plan outlives the call, so Spark can delete the shuffle files behind it.
    """
    pairs = _hub_pairs(apart, hubs, small) if hubs else _all_pairs(apart, small)
    near = pairs.where(_may_link(percent)).select(
        F.greatest("p.node", "q.node").alias("a"), F.least("p.node", "q.node").alias("b")) \
        .distinct().checkpoint()
    del pairs
    exchange.release_shuffles(docs.sparkSession)
    near = _closer(near, sets, percent).checkpoint()
    exchange.release_shuffles(docs.sparkSession)
    return similar(near, docs, sets, words_each, percent).checkpoint()


def near_duplicates(docs: DataFrame, words_each: int = SHINGLE_WORDS,
                    percent: int = SIMILAR_PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    A document's set holds its distinct shingles of ``words_each`` words (A-Z in
    lower case, split at ASCII white space). Two documents are linked when their
    shared shingles make up ``percent`` of all; ``component_id`` is the smallest
    ``doc_id`` reachable over links. Nothing is capped or estimated.

    A text of fewer words is one shingle. Null and empty texts have none and
    link with nothing. Rows that repeat a ``doc_id`` belong to one document. Rows
    without ``doc_id`` are linked with nothing and have a null component. Other
    columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sets = described(docs, words_each).checkpoint()
    known = sets.where("doc_id is not null and node is not null")
    named = docs.where("doc_id is not null")
    small = known.groupBy("node").agg(F.first("n_shingles").alias("n_shingles"),
                                      F.first("sketch").alias("sketch"))
    met = meetings(named, words_each, percent).checkpoint()
    exchange.release_shuffles(docs.sparkSession)
    apart = met.withColumn("component", F.col("node"))
    links = None
    for hubs in HUBS:
        found = _links(apart, hubs, small, named, known, words_each, percent)
        links = links.union(found) if links else found
        exchange.release_shuffles(docs.sparkSession)
        if hubs:
            apart = _still_apart(apart.drop("component"), components(links)).checkpoint()
            exchange.release_shuffles(docs.sparkSession)
    # A document that repeats with another text ties its sets together.
    same_id = known.groupBy("doc_id").agg(F.min("node").alias("b"), F.max("node").alias("high")) \
        .where("b < high").join(known, "doc_id").select(F.col("node").alias("a"), "b")
    groups = components(links.union(same_id))

    whole = known.join(groups, "node", "left").select(
        "doc_id", F.coalesce("component", "node").alias("component"))
    least = whole.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    of = whole.join(least, "component").groupBy("doc_id").agg(F.min("component_id").alias("component_id"))
    return sets.join(of, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def corpus_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of corpus documents that share 85 percent of their 4-word shingles."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicates(docs, words_each=4, percent=85)
