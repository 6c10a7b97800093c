"""Exact unigram token counts of whole texts.

Texts are split into pre-tokens (words with a leading space mark), and each
distinct pre-token of a batch is segmented once. The distinct pre-tokens form a
trie: words with the same first bytes share a node, and the best score of a
node, the most likely segmentation of that prefix, is computed once for all of
them from the scores of the nodes above. A word's token count is read at its end
node. The trie is built level by level, all nodes of a level at once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.llm import textarrays as ta

SPACE_MARK = "▁".encode()
#: Longer words are segmented one by one: they share no prefix worth a level of the trie.
TRIE_BYTES = 200
#: How far below the rarest piece sentencepiece scores what no piece covers.
UNKNOWN_PENALTY = 10.0


def load_pieces(path: str) -> dict[bytes, float]:
    """Pieces of a sentencepiece model with their log probabilities.

    A model of merge ranks (whole numbers) gives no probabilities, so pieces
    follow Zipf's law by rank, and counts can differ from that tokenizer's own.
    Single bytes absent from the vocabulary rank behind all others.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = [i for i in range(model.vocab_size())
           if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    ranked = [model.id_to_piece(i).encode() for i in ids]
    stored = [model.get_score(i) for i in ids]
    if any(score != int(score) for score in stored):
        absent = dict.fromkeys((bytes([b]) for b in range(256)), min(stored) - UNKNOWN_PENALTY)
        return absent | dict(zip(ranked, stored))
    total = np.log(np.sum(1 / np.arange(1, len(ranked) + 257)))
    scores = {piece: float(-np.log(rank + 1) - total) for rank, piece in enumerate(ranked)}
    for byte in range(256):
        scores.setdefault(bytes([byte]), float(-np.log(len(ranked) + 1 + byte) - total))
    return scores


def segment(word: bytes, scores: dict[bytes, float], longest: int) -> int:
    """Number of pieces in the most likely segmentation of one word."""
    best, count = [0.0], [0]
    for end in range(1, len(word) + 1):
        options = [(best[at] + scores[piece], at) for at in range(max(0, end - longest), end)
                   if (piece := word[at:end]) in scores]
        score, at = max(options, key=lambda o: (o[0], -o[1]))
        best.append(score)
        count.append(count[at] + 1)
    return count[-1]


class Pieces:
    """The vocabulary as sorted hashes by length, for looking up many spans at once."""

    def __init__(self, scores: dict[bytes, float]):
        self.scores = scores
        by_length: dict[int, list[bytes]] = {}
        for piece in scores:
            by_length.setdefault(len(piece), []).append(piece)
        self.longest = max(by_length)
        self.tables = {}
        for length, pieces in sorted(by_length.items(), reverse=True):
            at = np.arange(len(pieces)) * length
            hashes = ta.span_hashes(np.frombuffer(b"".join(pieces), np.uint8), at, at + length)
            order = np.argsort(hashes)
            self.tables[length] = hashes[order], np.array([scores[pieces[i]] for i in order])

    def counts(self, words: list[bytes]) -> np.ndarray:
        """Token count of each word of a list of distinct words."""
        sizes = np.array([len(w) for w in words], np.int64)
        order = np.argsort(-sizes, kind="stable")
        counts = np.zeros(len(words), np.int64)
        alone = int(np.count_nonzero(sizes > TRIE_BYTES))
        for i in order[:alone].tolist():
            counts[i] = segment(words[i], self.scores, self.longest)
        order = order[alone:]
        if len(order):
            counts[order] = self._trie([words[i] for i in order.tolist()], sizes[order])
        return counts

    def _trie(self, words: list[bytes], lengths: np.ndarray) -> np.ndarray:
        """Token counts of words sorted by falling length, one trie level after the other."""
        hashes = ta.SpanHasher(np.frombuffer(b"".join(words), np.uint8))
        starts = np.cumsum(lengths) - lengths
        counts = np.zeros(len(words), np.int64)
        # Of the last levels, per word: the best score of its prefix, and that segmentation's size.
        best, pieces = [np.zeros(len(words))], [np.zeros(len(words), np.int64)]
        for depth in range(1, int(lengths[0]) + 1):
            alive = int(np.searchsorted(-lengths, -depth, side="right"))
            ends = starts[:alive] + depth
            _, node, of = np.unique(hashes(starts[:alive], ends), return_index=True,
                                    return_inverse=True)
            score, count = np.full(len(node), -np.inf), np.zeros(len(node), np.int64)
            for length, (known, values) in self.tables.items():
                if length > depth:
                    continue
                spans = hashes(ends[node] - length, ends[node])
                place = np.minimum(np.searchsorted(known, spans), len(known) - 1)
                total = np.where(known[place] == spans, best[-length][node] + values[place], -np.inf)
                better = total > score
                score = np.where(better, total, score)
                count = np.where(better, pieces[-length][node] + 1, count)
            best.append(score[of])
            pieces.append(count[of])
            del best[:-self.longest], pieces[:-self.longest]
            ending = slice(int(np.searchsorted(-lengths, -depth, side="left")), alive)
            counts[ending] = pieces[-1][ending]
        return counts


@lru_cache(maxsize=1)
def _pieces(items: tuple[tuple[bytes, float], ...]) -> Pieces:
    return Pieces(dict(items))


def token_counts(docs: DataFrame, pieces: dict[bytes, float], text: str = "text") -> DataFrame:
    """``docs`` with ``n_words`` and ``n_tokens`` of each whole text.

    ``pieces`` maps each piece to its log probability and holds all single
    bytes, so that every text can be segmented. White space separates words and
    is counted only as the mark before each. The two columns replace input
    columns of the same name. Null and empty texts have 0 words and tokens;
    repeated rows are counted alike.
    """
    items = tuple(pieces.items())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _pieces(items)
        for batch in ta.slices(batches, text):
            data, offsets = ta.flat(batch.column(text))
            starts, ends, first = ta.word_spans(data, offsets, ta.NOT_SPACE)
            _, one, of = np.unique(ta.span_hashes(data, starts, ends), return_index=True,
                                   return_inverse=True)
            raw = data.tobytes()
            words = [SPACE_MARK + raw[s:e] for s, e in zip(starts[one].tolist(), ends[one].tolist())]
            upto = np.concatenate([[0], np.cumsum(table.counts(words)[of])])
            yield ta.with_columns(batch, n_words=pa.array(np.diff(first), pa.int64()),
                                  n_tokens=pa.array(np.diff(upto[first]), pa.int64()))

    both = docs.withColumns({"n_words": F.lit(0).cast("long"), "n_tokens": F.lit(0).cast("long")})
    return both.mapInArrow(count, both.schema)


def corpus_token_counts(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Words and tokens of every document of the corpus.

    ``model`` is a sentencepiece model file, by default the one in the folder
    that the environment variable TOKENIZER_DIR names.
    """
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return token_counts(docs, load_pieces(model)).drop("text")
