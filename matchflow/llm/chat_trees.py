r"""Format conversations for training as prefix trees.

Conversations that open with the same turns share them: a tree holds every
shared turn once, in depth-first order, and each turn names the ranges of its
ancestors, the only earlier text it may attend to, and the position ids it would
have in its own conversation. Tokens are characters (code points), so all
offsets count characters.

A turn is written as ``<s>[INST]role[/INST]text</s>``. Where a role or text
holds one of these four control strings, a backslash goes behind its first
character (``<\s>``), and one more where there are backslashes already, so
reading back restores every text.

Conversations are sorted by the hashes of their turns over the whole cluster,
which puts those with a common opening side by side. Trees are closed at a
size limit, so a popular opening fills many trees in many tasks and is repeated
once per tree.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters of formatted text after which a tree is closed, and conversations it may hold.
TREE_CHARS = 1 << 16
TREE_CONVERSATIONS = 1 << 10

_CONTROL = re.compile(r"([<\[])(\\*)(/?(?:s>|INST\]))")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(/?(?:s>|INST\]))")
_TURN = re.compile(r"<s>\[INST\](.*?)\[/INST\](.*?)</s>", re.DOTALL)

RANGE = "struct<start: long, end: long>"
TREES = (f"text string, turns array<struct<start: long, end: long, position: long, "
         f"loss: {RANGE}, ancestors: array<{RANGE}>>>, "
         "conversations array<struct<conv_id: long, last_turn: long>>")


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def format_turn(role: str, text: str) -> tuple[str, int]:
    """The turn as written, and where its text begins."""
    head = f"<s>[INST]{escape(role)}[/INST]"
    return f"{head}{escape(text)}</s>", len(head)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


class Tree:
    """A prefix tree under construction, fed with conversations in sorted order."""

    def __init__(self):
        self.text: list[str] = []
        self.size = 0
        self.turns: list[dict] = []
        self.conversations: list[dict] = []
        self.path: list[tuple[tuple[str, str], int]] = []

    def add(self, conv_id: int | None, turns: list[tuple[str, str]], trained_role: str) -> None:
        """Share the turns that the conversation before begins with too; write the others."""
        shared = 0
        while shared < min(len(turns), len(self.path)) and self.path[shared][0] == turns[shared]:
            shared += 1
        del self.path[shared:]
        for role, text in turns[shared:]:
            written, head = format_turn(role, text)
            parent = self.turns[self.path[-1][1]] if self.path else None
            above = parent["ancestors"] + [{"start": parent["start"], "end": parent["end"]}] \
                if parent else []
            if len(above) > 1 and above[-2]["end"] == above[-1]["start"]:
                above = above[:-2] + [{"start": above[-2]["start"], "end": above[-1]["end"]}]
            start, end = self.size, self.size + len(written)
            self.turns.append({
                "start": start, "end": end, "ancestors": above,
                "position": parent["position"] + parent["end"] - parent["start"] if parent else 0,
                "loss": {"start": start + head, "end": end - len("</s>")}
                if role == trained_role else None})
            self.path.append(((role, text), len(self.turns) - 1))
            self.text.append(written)
            self.size = end
        self.conversations.append({"conv_id": conv_id, "last_turn": self.path[-1][1]})


def chat_trees(turns: DataFrame, trained_role: str = "assistant", tree_chars: int = TREE_CHARS,
               tree_conversations: int = TREE_CONVERSATIONS) -> DataFrame:
    """One row per tree: its ``text``, its ``turns`` and its ``conversations``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. A turn has its range in ``text``, the ``position`` id of its first
    character, the range ``loss`` to train on (null unless ``trained_role``
    speaks) and the ranges of its ``ancestors``. A conversation is its last turn
    with that turn's ancestors.

    Null roles and texts are empty. Rows with the same ``turn`` are all kept, in
    order of role and text; a null ``turn`` comes first, and each row without
    ``conv_id`` is a conversation of its own. No rows give no trees.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    said = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("said"))
    named = said.where("conv_id is not null").groupBy("conv_id") \
        .agg(F.sort_array(F.collect_list("said")).alias("turns"), F.lit(0).cast("long").alias("place"))
    # Without an id, equal turns are told apart by their place, so that they too spread over tasks.
    whole = named.union(said.where("conv_id is null").select(
        "conv_id", F.array("said"), F.monotonically_increasing_id()))
    # Eight bytes for each turn: equal openings are equal prefixes of the sort key.
    key = F.array_join(F.transform("turns", lambda t: F.lpad(F.hex(F.xxhash64(t["role"], t["text"])),
                                                             16, "0")), "")
    ordered = whole.withColumn("opening", key).repartitionByRange("opening", "conv_id", "place") \
        .sortWithinPartitions("opening", "conv_id", "place")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = Tree()
        for batch in batches:
            for conv_id, said in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if tree.size > tree_chars or len(tree.conversations) >= tree_conversations:
                    yield _row(tree)
                    tree = Tree()
                tree.add(conv_id, [(t["role"], t["text"]) for t in said], trained_role)
        if tree.conversations:
            yield _row(tree)

    return ordered.select("conv_id", "turns").mapInArrow(build, TREES)


_RANGE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_TURNS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("position", pa.int64()),
                             ("loss", _RANGE), ("ancestors", pa.list_(_RANGE))]))
_CONVERSATIONS = pa.list_(pa.struct([("conv_id", pa.int64()), ("last_turn", pa.int64())]))


def _row(tree: Tree) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(["".join(tree.text)]), pa.array([tree.turns], _TURNS),
         pa.array([tree.conversations], _CONVERSATIONS)], ["text", "turns", "conversations"])


def _sha256(parts: list[str]) -> str:
    return hashlib.sha256("".join(parts).encode("utf-8", "surrogatepass")).hexdigest()


def conversation_digests(trees: DataFrame) -> DataFrame:
    """What each conversation reads like when taken back out of its tree.

    Per conversation: its turns and their digest, the characters trained on and
    the digest of that text, and the length of its formatted text.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for tree in batch.to_pylist():
                text, turns = tree["text"], tree["turns"]
                at = {t["start"]: t for t in turns}
                for c in tree["conversations"]:
                    last = turns[c["last_turn"]]
                    ranges = [*last["ancestors"], last]
                    said = "".join(text[r["start"]:r["end"]] for r in ranges)
                    trained = []
                    for r in ranges:
                        start = r["start"]
                        while start < r["end"]:
                            if loss := at[start]["loss"]:
                                trained.append(unescape(text[loss["start"]:loss["end"]]))
                            start = at[start]["end"]
                    back = read_turns(said)
                    rows.append({
                        "conv_id": c["conv_id"], "n_turns": len(back),
                        "turns_sha256": _sha256([f"{r}\n{t}\n" for r, t in back]),
                        "loss_chars": sum(map(len, trained)), "loss_sha256": _sha256(trained),
                        "formatted_chars": len(said)})
            yield pa.RecordBatch.from_pylist(rows, _DIGESTS)
    return trees.mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, "
                                  "loss_chars long, loss_sha256 string, formatted_chars long")


_DIGESTS = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                      ("loss_chars", pa.int64()), ("loss_sha256", pa.string()),
                      ("formatted_chars", pa.int64())])
