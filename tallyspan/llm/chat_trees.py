"""Merge conversations into prefix trees: training sequences that store shared turns once.

Sorting conversations by their turns lists the leaves of their prefix tree in depth-first order. A
distributed sort therefore does the merging, however many conversations share a prefix, and a task
only compares each conversation with the previous one.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import batched, takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    inline,
    isnull,
    make_valid_utf8,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyspan.llm.byte_pairs import Tokenizer
from tallyspan.llm.chat_template import (
    CLOSE,
    OPEN,
    escape,
    format_header,
    parse_turns,
    unescape,
)
from tallyspan.llm.columns import elementwise_udf, or_empty
from tallyspan.settings import require_at_least

TREE_SCHEMA = """
    tree_id bigint, token_ids array<int>, position_ids array<int>, loss_mask array<boolean>,
    nodes array<struct<
        start: int, end: int, parent: int,
        ancestors: array<struct<start: int, end: int>>, conv_ids: array<bigint>>>"""
_DECODED_SCHEMA = """array<struct<
    conv_ids: array<bigint>, formatted: string,
    turns: array<struct<role: string, text: string>>, loss_text: string>>"""

_ROWS_PER_BATCH = 64

Turn = tuple[str, str]


def build_trees(
    turns_df: DataFrame,
    tokenizer: Tokenizer,
    max_tokens: int = 8192,
    max_conversations: int = 4096,
    loss_role: str = "assistant",
    learn_to_stop: bool = False,
) -> DataFrame:
    """Build ``TREE_SCHEMA`` rows from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    A tree stores the ``token_ids`` of each turn once, in depth-first order. ``position_ids`` are
    relative to the start of a token's conversation. Each entry in ``nodes`` is a turn: its tokens
    span ``[start, end)`` and attend to earlier tokens of the turn and to the ``ancestors``
    intervals. ``conv_ids`` lists the conversations that end at that turn. The ``loss_mask`` covers
    the texts of ``loss_role``, plus their closing special tokens if ``learn_to_stop`` is set. The
    special tokens get the two ids after the tokenizer's ranks.

    ``tree_id`` is the id of the tree's first conversation. A tree ends at ``max_tokens``, at
    ``max_conversations`` or at a partition boundary, and the next tree repeats the shared prefix.
    Longer conversations are never truncated, so each conversation must fit in a single task.

    Turns are ordered by ``turn``, nulls last, with ties broken by role and text. A null role or
    text is treated as empty, and duplicate rows become repeated turns. Rows with a null ``conv_id``
    form one conversation. Other columns are ignored, and empty input returns no rows.
    """
    require_at_least(1, max_tokens=max_tokens, max_conversations=max_conversations)
    tokenizer = _with_special_tokens(tokenizer)
    schema = to_arrow_schema(StructType.fromDDL(TREE_SCHEMA))

    def encode_turn(turn: Turn) -> _Node:
        role, text = turn
        header_ids = np.append(
            tokenizer.special_id(OPEN), tokenizer.encode(format_header(role))
        )
        parts = [
            header_ids,
            tokenizer.encode(escape(text)),
            [tokenizer.special_id(CLOSE)],
        ]
        mask = np.repeat([False, True, learn_to_stop], list(map(len, parts)))
        return _Node(
            turn, np.concatenate(parts).astype(np.int32), mask & (role == loss_role)
        )

    def generate_tree_rows(
        conversations: Iterable[tuple[int, list[Turn]]],
    ) -> Iterator[dict]:
        tree = _Tree()
        for conv_id, turns in conversations:
            prefix = tree.shared_with(turns)
            suffix = [encode_turn(turn) for turn in turns[len(prefix) :]]
            too_long = (
                suffix
                and tree.n_tokens + sum(len(node.ids) for node in suffix) > max_tokens
            )
            if tree.nodes and (
                not prefix or too_long or len(tree.conv_ids) >= max_conversations
            ):
                yield tree.row()
                tree, prefix, suffix = (
                    _Tree(),
                    [],
                    [encode_turn(node.turn) for node in prefix] + suffix,
                )
            tree.add(conv_id, prefix, suffix)
        if tree.nodes:
            yield tree.row()

    def merge_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = (
            (conv_id.as_py(), [(turn["role"], turn["text"]) for turn in turns.as_py()])
            for batch in batches
            for conv_id, turns in zip(batch["conv_id"], batch["turns"])
        )
        for rows in batched(generate_tree_rows(conversations), _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(rows), schema)

    role, text = (
        make_valid_utf8(or_empty(name)).alias(name) for name in ("role", "text")
    )
    sorted_turns = sort_array(collect_list(struct(isnull("turn"), "turn", role, text)))
    by_conv_id = turns_df.groupBy(col("conv_id").cast("long").alias("conv_id"))
    path = transform("turns", lambda turn: xxhash64(turn["role"], turn["text"]))
    conversations = by_conv_id.agg(sorted_turns.alias("turns")).withColumn("path", path)
    return (
        conversations.orderBy("path", "conv_id")
        .drop("path")
        .mapInArrow(merge_prefixes, TREE_SCHEMA)
    )


def decode_conversations(trees: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode each conversation from the tokens that its last token attends to.

    Returns one row per conversation with ``conv_id``, ``tree_id``, the ``formatted`` text, its
    ``turns`` and the ``loss_text`` selected by the loss mask. The last two are unescaped.
    """
    tokenizer = _with_special_tokens(tokenizer)

    def decode_tree(tree: pa.Scalar) -> list[tuple]:
        token_ids = tree["token_ids"].values.to_numpy()
        mask = tree["loss_mask"].values.to_numpy(zero_copy_only=False)
        decoded = []
        for node in filter(lambda node: node["conv_ids"], tree["nodes"].as_py()):
            spans = [*node["ancestors"], node]
            attended = np.concatenate(
                [np.arange(span["start"], span["end"]) for span in spans]
            )
            formatted = tokenizer.decode(token_ids[attended]).decode()
            loss_text = tokenizer.decode(token_ids[attended[mask[attended]]]).decode()
            decoded.append(
                (
                    node["conv_ids"],
                    formatted,
                    parse_turns(formatted),
                    unescape(loss_text),
                )
            )
        return decoded

    decoded = elementwise_udf(decode_tree, _DECODED_SCHEMA)(
        struct("token_ids", "loss_mask", "nodes")
    )
    return trees.select("tree_id", inline(decoded)).select(
        explode("conv_ids").alias("conv_id"),
        "tree_id",
        "formatted",
        "turns",
        "loss_text",
    )


def _with_special_tokens(tokenizer: Tokenizer) -> Tokenizer:
    return Tokenizer(tokenizer.tokens, special=[OPEN, CLOSE])


@dataclass
class _Node:
    """An encoded turn and its location, which is set when it is added to a tree."""

    turn: Turn
    ids: np.ndarray
    mask: np.ndarray
    number: int = 0
    start: int = 0
    position: int = 0
    parent: int | None = None
    ancestors: list[tuple[int, int]] = field(default_factory=list)
    conv_ids: list[int] = field(default_factory=list)

    @property
    def end(self) -> int:
        return self.start + len(self.ids)

    def visible(self) -> list[tuple[int, int]]:
        """Return the token intervals of the ancestors and this turn, merging adjacent ones."""
        if self.ancestors and self.ancestors[-1][1] == self.start:
            return [*self.ancestors[:-1], (self.ancestors[-1][0], self.end)]
        return [*self.ancestors, (self.start, self.end)]


@dataclass
class _Tree:
    """A prefix tree under construction, with the ``path`` of the last conversation added."""

    nodes: list[_Node] = field(default_factory=list)
    path: list[_Node] = field(default_factory=list)
    conv_ids: list[int] = field(default_factory=list)

    @property
    def n_tokens(self) -> int:
        return self.nodes[-1].end if self.nodes else 0

    def shared_with(self, turns: list[Turn]) -> list[_Node]:
        matches = takewhile(lambda pair: pair[0].turn == pair[1], zip(self.path, turns))
        return [node for node, _ in matches]

    def add(self, conv_id: int, prefix: list[_Node], suffix: list[_Node]) -> None:
        self.path = prefix
        for node in suffix:
            node.number, node.start = len(self.nodes), self.n_tokens
            if self.path:
                parent = self.path[-1]
                node.parent, node.ancestors = parent.number, parent.visible()
                node.position = parent.position + len(parent.ids)
            self.nodes.append(node)
            self.path.append(node)
        self.path[-1].conv_ids.append(conv_id)
        self.conv_ids.append(conv_id)

    def row(self) -> dict:
        positions = [node.position + np.arange(len(node.ids)) for node in self.nodes]
        return {
            "tree_id": self.conv_ids[0],
            "token_ids": np.concatenate([node.ids for node in self.nodes]),
            "position_ids": np.concatenate(positions).astype(np.int32),
            "loss_mask": np.concatenate([node.mask for node in self.nodes]),
            "nodes": [
                (n.start, n.end, n.parent, n.ancestors, n.conv_ids) for n in self.nodes
            ],
        }
