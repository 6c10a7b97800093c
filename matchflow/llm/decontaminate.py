"""Find and remove benchmark passages in training documents.

The benchmark's texts are turned into hashed windows of ten normalised words,
which every task receives. A task views its documents as arrays of word hashes,
looks up all windows at once and compares the words of each hit, so a hash
collision never marks a document.

The broadcast is bounded: benchmark items are dealt to blocks of at most
``BLOCK_CHARS`` of text, and the documents are scanned once per block only when
a benchmark exceeds that size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.llm import textarrays as ta

WINDOW_WORDS = 10
#: Characters of benchmark text that one broadcast may hold.
BLOCK_CHARS = 32 << 20


class PassageIndex:
    """Word windows of benchmark items: sorted hashes, and each window's words and item."""

    def __init__(self, items: list[tuple[str, str | None]], window: int):
        column = pa.array([t for _, t in items], pa.string())
        data, offsets = ta.flat(column)
        data = ta.LOWER[data]
        starts, ends, first = ta.word_spans(data, offsets, ta.ALPHANUMERIC)
        words = ta.span_hashes(data, starts, ends)
        raw = data.tobytes()
        found: dict[int, dict[int, dict[tuple, set]]] = {}
        for k, (name, _) in enumerate(items):
            n = int(first[k + 1] - first[k])
            length = min(n, window)
            if not n:
                continue
            at = np.arange(first[k], first[k + 1] - length + 1)
            for h, i in zip(ta.span_hashes(words, at, at + length).tolist(), at.tolist()):
                text = tuple(raw[starts[j]:ends[j]] for j in range(i, i + length))
                found.setdefault(length, {}).setdefault(h, {}).setdefault(text, set()).add(name)
        self.tables = {length: (np.array(sorted(table), np.uint64), table)
                       for length, table in found.items()}


def _hits(index: PassageIndex, data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
          first: np.ndarray) -> tuple[np.ndarray, list[set]]:
    """Per word whether a benchmark window covers it; per document the items found."""
    words = ta.span_hashes(data, starts, ends)
    hit = np.zeros(len(starts), bool)
    items: list[set] = [set() for _ in range(len(first) - 1)]
    raw = data.tobytes()
    for length, (sorted_hashes, table) in index.tables.items():
        at = ta.windows(first, length)
        hashes = ta.span_hashes(words, at, at + length)
        place = np.minimum(np.searchsorted(sorted_hashes, hashes), len(sorted_hashes) - 1)
        same = sorted_hashes[place] == hashes
        at, hashes = at[same], hashes[same]
        rows = np.searchsorted(first, at, side="right") - 1
        for i, h, row in zip(at.tolist(), hashes.tolist(), rows.tolist()):
            text = tuple(raw[starts[j]:ends[j]] for j in range(i, i + length))
            if names := table[h].get(text):
                hit[i:i + length] = True
                items[row] |= names
    return hit, items


def _scan(index: PassageIndex, text: str):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.slices(batches, text):
            data, offsets = ta.flat(batch.column(text))
            data = ta.LOWER[data]
            starts, ends, first = ta.word_spans(data, offsets, ta.ALPHANUMERIC)
            hit, items = _hits(index, data, starts, ends, first)
            earlier = zip(batch.column("items").to_pylist(), batch.column("spans").to_pylist())
            spans = []
            for row, (names, ranges) in enumerate(earlier):
                items[row].update(names)
                own = slice(first[row], first[row + 1])
                at = starts[own] - offsets[row]
                for r in ranges:
                    hit[own] |= (at >= r["start"]) & (at < r["end"])
                covered = np.flatnonzero(hit[own]) + first[row]
                runs = np.split(covered, np.flatnonzero(np.diff(covered) > 1) + 1)
                spans.append([{"start": int(starts[r[0]] - offsets[row]),
                               "end": int(ends[r[-1]] - offsets[row]), "words": len(r)}
                              for r in runs if len(r)])
            yield ta.with_columns(
                batch, n_words=pa.array(np.diff(first), pa.int64()),
                items=pa.array([sorted(s) for s in items], batch.schema.field("items").type),
                spans=pa.array(spans, batch.schema.field("spans").type))
    return scan


def _blocks(benchmark: DataFrame, limit: int) -> Iterator[list[tuple[str, str | None]]]:
    """Benchmark items in blocks of at most ``limit`` characters, one item at least."""
    block, size = [], 0
    for name, text in benchmark.toLocalIterator():
        if block and size + len(text or "") > limit:
            yield block
            block, size = [], 0
        block.append((name, text))
        size += len(text or "")
    yield block


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                  text: str = "text", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``docs`` with the benchmark passages found in each text.

    ``benchmark`` has ``item_id`` and ``text``. Texts are compared by their
    words (ASCII letters and digits, any other character from U+0080), with A-Z
    in lower case. An item shorter than ``window`` words counts as one window.

    Added columns: ``n_words``; ``items``, the sorted ids found; ``spans``, the
    byte ranges covered, apart and in order, with their word counts. They
    replace input columns of the same name. Null and empty texts have no words,
    so nothing is found in them, nor is an item without words or id ever found;
    repeated rows are scanned alike, and an empty benchmark finds nothing.
    """
    result = docs.withColumns({
        "n_words": F.lit(0).cast("long"), "items": F.expr("cast(array() as array<string>)"),
        "spans": F.expr("cast(array() as array<struct<start: long, end: long, words: long>>)")})
    items = benchmark.select(F.col("item_id").cast("string"), "text").where("item_id is not null")
    for block in _blocks(items, block_chars):
        result = result.mapInArrow(_scan(PassageIndex(block, window), text), result.schema)
    return result


def remove_passages(docs: DataFrame, benchmark: DataFrame, whole_documents: bool = False,
                    window: int = WINDOW_WORDS, text: str = "text") -> DataFrame:
    """``docs`` without benchmark passages, or without the documents that hold any.

    A removed passage leaves the text around it as it was. Columns are those of
    ``docs``. Documents without a passage, null texts included, stay unchanged.
    """
    others = F.struct(*[f"`{c}`" for c in docs.columns if c != text], F.lit(0).alias("_"))
    marked = find_passages(docs.select(F.col(f"`{text}`").alias("text"), others.alias("_others")),
                           benchmark, window)
    if whole_documents:
        marked = marked.where("size(items) = 0")
    raw = F.encode("text", "utf-8")
    # The kept pieces lie between the end of one span and the start of the next.
    cuts = F.concat(F.array(F.lit(0).cast("long")), F.col("spans.end"))
    stops = F.concat(F.col("spans.start"), F.array(F.octet_length("text").cast("long")))
    pieces = F.zip_with(cuts, stops, lambda a, b: F.decode(
        F.substring(raw, (a + 1).cast("int"), (b - a).cast("int")), "utf-8"))
    cleaned = F.when(F.size("spans") > 0, F.array_join(pieces, "")).otherwise(F.col("text"))
    return marked.select(*[cleaned.alias(c) if c == text else F.col(f"_others.`{c}`").alias(c)
                           for c in docs.columns])


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document of the corpus: its words, those in benchmark passages, and the items found."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["words"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"))
