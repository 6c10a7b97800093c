"""The corpus operators against plain Python on small rows. All texts are made up."""

import collections
import hashlib
import math
import random
import re
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from matchflow.llm import (chat_trees, decontaminate, exchange, factor_dedup, mixing,
                           near_duplicates, quality_classifier, quality_rules, shared_passages,
                           suffix_dedup, token_counts)

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n\t", "a", "é", "x" * 5000, "the same words again " * 40, "a\x00b |$ É\nA\nA\n"]


def corpus(seed=3, size=60):
    """Random texts that share passages, with copies, odd texts and a repeated row."""
    draw = random.Random(seed)
    words = ["w%d" % i for i in range(300)] + ["É", "über", "the", "of"]
    shared = [" ".join(draw.choices(words, k=40)) for _ in range(4)]
    texts = list(ODD)
    for _ in range(size):
        own = [" ".join(draw.choices(words, k=draw.randint(5, 90))) for _ in range(2)]
        texts.append(f" {draw.choice(shared)}\n".join(own))
    for _ in range(15):
        copy = draw.choice(texts[len(ODD):]).split(" ")
        copy[draw.randrange(len(copy))] = "changed"
        texts.append(" ".join(copy))
    rows = list(enumerate(texts))
    return rows + [rows[-1]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "s%d" % (i % 3) if i % 7 else None, "clash", 0.0) for i, t in corpus()]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, items string, score double")


@pytest.fixture(scope="module")
def nothing(spark, docs):
    return spark.createDataFrame([], docs.schema)


def removed(units, window, joiner):
    """What stays of each document, and how much went, by remembering every earlier window."""
    seen, found = set(), {}
    for doc in sorted(units):
        own, gone = units[doc], [False] * len(units[doc])
        starts = [tuple(own[i:i + window]) for i in range(len(own) - window + 1)]
        for i, w in enumerate(starts):
            if w in seen:
                gone[i:i + window] = [True] * window
        seen.update(starts)
        found[doc] = (sum(gone), joiner([u for u, g in zip(own, gone) if not g]))
    return found


def test_byte_strings_of_earlier_documents_go(docs, nothing):
    expected = removed({i: (t or "").encode() for i, t in corpus()}, 50, bytes)
    rows = suffix_dedup.without_repeats(docs).collect()
    assert len(rows) == docs.count()
    assert {r["doc_id"]: (r["n_removed"], bytes(r["kept"])) for r in rows} == expected
    assert suffix_dedup.without_repeats(nothing).count() == 0


def test_pieces_are_compared_a_few_seeds_at_a_time():
    count, sizes = 30_000, []
    rows = np.arange(count)
    pieces = shared_passages.Pieces(rows.astype(np.uint64) // np.uint64(3), rows, rows, rows, rows, rows[:, None])

    def repeated(block, window):
        sizes.append(len(block.key))
        return block.doc[:, None] % 3 == np.arange(window)
    found = shared_passages._by_blocks(pieces, 2, repeated)
    assert (found == (rows[:, None] % 3 == np.arange(2))).all()
    assert max(sizes) < 5_000 and all(size % 3 == 0 for size in sizes)


def test_suffixes_are_ranked_by_their_first_bytes():
    draw = np.random.default_rng(1)
    strings = draw.integers(0, 2, (40, 60), np.uint8)
    strings[20:] = strings[:20]
    for length in (3, 8, 13, 50):
        ranks = suffix_dedup.suffix_ranks(strings, length)
        starts = [bytes(s[i:i + length]) for s in strings for i in range(60 - length + 1)]
        order = {start: rank for rank, start in enumerate(sorted(set(starts)))}
        assert ranks.ravel().tolist() == [order[s] for s in starts]


def test_word_sequences_of_earlier_documents_go(docs, nothing):
    expected = removed({i: WORDS.findall(t or "") for i, t in corpus()}, 13, " ".join)
    rows = factor_dedup.without_copies(docs).collect()
    assert {r["doc_id"]: (r["n_removed"], " ".join(WORDS.findall(r["text"] or ""))) for r in rows} == expected
    unchanged = {i: t for i, t in corpus() if not expected[i][0]}
    assert {r["doc_id"]: r["text"] for r in rows if not r["n_removed"]} == unchanged
    assert factor_dedup.without_copies(nothing).count() == 0


@pytest.mark.parametrize("words_each, percent", [(4, 85), (5, 80), (1, 60)])
def test_components_of_near_duplicates(docs, words_each, percent):
    sets = {}
    for i, t in corpus():
        w = WORDS.findall((t or "").lower().replace("é", "É") if t == "É" else (t or "").translate(
            {c: c + 32 for c in range(65, 91)}))
        sets[i] = {tuple(w[k:k + words_each]) for k in range(max(1, len(w) - words_each + 1))} if w else set()
    parent = {i: i for i in sets}
    for _ in sets:  # the smallest label spreads over links until nothing changes
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]):
                    parent[a] = parent[b] = min(parent[a], parent[b])
        if all(parent[parent[i]] == parent[i] for i in parent):
            break
    rows = near_duplicates.near_duplicates(docs, words_each, percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == \
        {i: (len(sets[i]), parent[i]) for i in sets}


def test_similar_sets_always_share_a_key():
    draw = np.random.default_rng(5)
    for percent in (60, 80, 85, 95):
        for size in [*range(1, 40), 100, 333, 1000]:
            a = np.unique(draw.integers(0, 2**63, size).astype(np.uint64) * np.uint64(2))
            change = size * (100 - percent) // 100
            b = np.unique(np.concatenate([a[change:], draw.integers(0, 2**63, change // 2).astype(np.uint64)]))
            both = len(np.intersect1d(a, b))
            if 100 * both >= percent * (len(a) + len(b) - both) and len(a) != both:
                assert len(np.intersect1d(near_duplicates.segment_keys(a, percent),
                                          near_duplicates.segment_keys(b, percent)))


@pytest.fixture
def shuffled(monkeypatch):
    """Bytes of the keys in each shuffle of dealt arrays, in order."""
    sizes, by_part = [], exchange.by_part

    def noted(dealt, parts):
        if "key" in dealt.columns:
            sizes.append(dealt.agg(F.sum(F.length("key"))).first()[0])
        return by_part(dealt, parts)
    monkeypatch.setattr(exchange, "by_part", noted)
    return sizes


def test_no_shuffle_holds_most_of_the_segment_hashes(docs, shuffled):
    near_duplicates.meetings(docs, 5, 80).count()
    assert max(shuffled) < sum(shuffled) / 2


def test_benchmark_passages_are_found_and_removed(spark, docs):
    passage = "zero One two, three four five six seven eight nine TEN eleven"
    bench = spark.createDataFrame([("b1", passage), ("b2", "short Item"), ("b3", None), ("b4", "--")],
                                  "item_id string, text string")
    texts = [(1, f"Before. {passage.upper()} After é."), (2, "a SHORT... item, here"), (3, "clean"),
             (4, None), (5, " ".join(passage.split()[:9]))]
    rows = spark.createDataFrame(texts, "doc_id long, text string")
    for block in (1 << 20, 5):
        found = {r["doc_id"]: (r["items"], sum(s["words"] for s in r["spans"]))
                 for r in decontaminate.find_passages(rows, bench, block_chars=block).collect()}
        assert found == {1: (["b1"], 12), 2: (["b2"], 2), 3: ([], 0), 4: ([], 0), 5: ([], 0)}
    cleaned = {r["doc_id"]: r["text"] for r in decontaminate.remove_passages(rows, bench).collect()}
    assert cleaned == dict(texts) | {1: "Before.  After é.", 2: "a , here"}
    assert decontaminate.remove_passages(docs, bench, whole_documents=True).count() == docs.count()


def test_quality_counts(docs, nothing):
    for r in quality_rules.judged(docs).collect():
        text = r["text"] or ""
        words, lines = WORDS.findall(text), [x for x in text.split("\n") if WORDS.search(x)]
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        repeated = {k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1
                    for k in range(i, i + 3)}
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == \
            (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert r["base_failed"] == (len(words) < 50 or 2 * len(repeated) > len(words))
    assert quality_rules.judged(nothing).count() == 0


def test_unbroken_junk_weighs_in_the_verdict(spark):
    draw = random.Random(5)
    words = "the of and some plain words that people read in a text about their day with others".split()
    plain = [" ".join(draw.choices(words, k=120)) for _ in range(300)]
    # Made up for the test: random characters that look like encoded data.
    junk = "".join(draw.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", k=20000))
    code = "".join(f"function(a,b){{return(a.x{i}(b))}};" for i in range(900))
    texts = list(enumerate([*plain, f"{plain[0]} {junk}", f"{plain[1]} {code}"]))
    kept = {r["doc_id"]: r["kept"] for r in quality_rules.judged(
        spark.createDataFrame(texts, "doc_id long, text string")).collect() if not r["base_failed"]}
    assert not kept.pop(300) and not kept.pop(301) and len(kept) > 100 and all(kept.values())


def test_repeats_of_many_different_windows(spark):
    words = [f"w{i}" for i in range(60)]
    row = spark.createDataFrame([(words + words + ["end"],)], "words array<string>")
    assert row.select(quality_rules.repeated_words(row.words)).first()[0] == 120


def test_token_counts_are_the_best_segmentation(docs):
    pieces = {bytes([b]): -9.0 - b / 1000 for b in range(256)} | {
        p.encode(): -s for p, s in (("▁w", 3.1), ("w1", 3.7), ("▁w1", 4.2), ("▁the", 4.9), ("12", 5.3), ("É", 6.1))}
    longest = max(map(len, pieces))
    for r in token_counts.token_counts(docs, pieces).collect():
        words = WORDS.findall(r["text"] or "")
        assert r["n_words"] == len(words)
        assert r["n_tokens"] == sum(token_counts.segment(("▁" + w).encode(), pieces, longest) for w in words)


def test_stored_probabilities_of_a_unigram_model_are_used(tmp_path):
    sentencepiece = pytest.importorskip("sentencepiece")
    sentencepiece.SentencePieceTrainer.train(
        sentence_iterator=iter([t for _, t in corpus() if t and "\0" not in t]), model_prefix=str(tmp_path / "m"),
        vocab_size=60, model_type="unigram", hard_vocab_limit=False, minloglevel=2)
    model = sentencepiece.SentencePieceProcessor(model_file=str(tmp_path / "m.model"))
    pieces = token_counts.load_pieces(str(tmp_path / "m.model"))
    for i in range(3, model.vocab_size()):
        assert pieces[model.id_to_piece(i).encode()] == model.get_score(i)


def test_turns_without_conversation_stand_alone(spark):
    turns = spark.createDataFrame([(None, 0, "user", t) for t in ("a", "b", "b")] + [(1, 0, "user", "a")],
                                  "conv_id long, turn long, role string, text string")
    found = chat_trees.conversation_digests(chat_trees.chat_trees(turns)).collect()
    assert sorted((r["conv_id"] or 0, r["n_turns"]) for r in found) == [(0, 1), (0, 1), (0, 1), (1, 1)]


def test_conversations_read_back_from_shared_trees(spark):
    said = [(c, n, ("user", "assistant")[n % 2], f"turn {n} <s> <\\/s>[INST]{'' if n < 3 else c}")
            for c in range(40) for n in range(5)]
    said += [(50, None, None, None), (50, 1, "assistant", "é"), (50, 1, "assistant", "é"), (None, 0, "user", "x")]
    turns = spark.createDataFrame(said, "conv_id long, turn long, role string, text string")
    trees = chat_trees.chat_trees(turns, tree_chars=600).cache()
    assert trees.count() > 1 and trees.selectExpr("sum(size(turns))").first()[0] < len(said)
    found = {r["conv_id"]: r for r in chat_trees.conversation_digests(trees).collect()}
    for c in {s[0] for s in said}:
        own = sorted((s for s in said if s[0] == c), key=lambda s: -1 if s[1] is None else s[1])
        whole = "".join(f"{r or ''}\n{t or ''}\n" for _, _, r, t in own)
        trained = "".join(t for _, _, r, t in own if r == "assistant")
        assert found[c]["turns_sha256"] == hashlib.sha256(whole.encode()).hexdigest()
        assert found[c]["loss_sha256"] == hashlib.sha256(trained.encode()).hexdigest()
    assert chat_trees.chat_trees(turns.where("false")).count() == 0


def test_targets_follow_weights_up_to_the_limit(spark, docs, nothing):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000), (None, 1000)], "source string, size long")
    targets = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    rest = 3010 - 30  # "a" stops at three times its size; weights 2, 3 and 1 share the rest
    assert targets == pytest.approx({"a": 30, "b": rest * 2 / 6, "c": rest * 3 / 6, None: rest / 6})
    shares = mixing.share_of_mix(docs).collect()
    taken, target = collections.Counter(), {}
    for r in shares:
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
        assert 0 <= r["taken"] <= 3 * r["size"]
    assert all(abs(taken[s] - t) < 0.02 * t + 10 for s, t in target.items())
    mixed = mixing.mixed_documents(docs).collect()
    assert sum(len(WORDS.findall(r["text"])) for r in mixed) == sum(taken.values())
    assert mixing.share_of_mix(nothing).count() == 0


def test_mix_holds_whole_documents_of_small_sources(spark):
    rows = [(i, "ab"[i % 2], " ".join(f"d{i}w{k}" for k in range(20 + i % 7))) for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    texts, cut = {i: t for i, _, t in rows}, collections.Counter()
    for r in mixing.mixed_documents(docs, weights=(1.0, 2.0)).collect():
        assert r["text"].strip() in texts[r["doc_id"]]
        cut[r["source"]] += r["text"] != texts[r["doc_id"]]
    assert max(cut.values()) <= 1
    for r in mixing.share_of_mix(docs, weights=(1.0, 2.0)).groupBy("source", "target").sum("taken").collect():
        assert abs(r["sum(taken)"] - r["target"]) <= 1


def test_classifier_tells_held_out_junk(spark, docs):
    draw = random.Random(2)
    words = ["some", "plain", "words", "of", "text", "that", "reads", "well", "and", "on"]

    def text(good):
        own = draw.choices(words, k=60)
        return " ".join(own) if good else " ".join(w.upper() + "$$$" for w in own)

    rows = [(text(i % 3 > 0), float(i % 3 > 0)) for i in range(200)]
    model = quality_classifier.fit(spark.createDataFrame(rows[:100], "text string, label double"))
    scores = quality_classifier.scored(
        spark.createDataFrame(rows[100:], "text string, label double"), model).collect()
    assert all((r["score"] >= 0.5) == (r["label"] == 1) for r in scores)
    assert all(0 <= r["score"] <= 1 for r in quality_classifier.scored(docs, model).collect())


def test_classifier_tells_texts_by_their_words(spark):
    draw = random.Random(4)
    # Made up for the test: both kinds have words of five lower-case letters.
    kinds = (["cheap", "pills", "order", "today", "prize", "bonus"], ["plain", "words", "reads", "quite", "clear", "thing"])
    rows = [(" ".join(draw.choices(kinds[i % 2], k=60)), float(i % 2)) for i in range(200)]
    model = quality_classifier.fit(spark.createDataFrame(rows[:100], "text string, label double"))
    scores = quality_classifier.scored(spark.createDataFrame(rows[100:], "text string, label double"), model)
    assert all((r["score"] >= 0.5) == (r["label"] == 1) for r in scores.collect())
