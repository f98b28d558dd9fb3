"""Byte-level BPE as a tree reduction: halves are encoded independently, then merged at the split.

The tree has two levels. At each, only a window around the split needs to be re-encoded.

*Across a text.* The split pattern has no lookbehind, and none of its matches crosses from a letter
to a non-letter, from a digit to a non-digit, or from any other character to whitespace. Such a
*safe boundary* therefore ends a match regardless of context. The window at a split extends to the
nearest safe boundary on either side, and all tokens outside it are final.

*Within one match.* A token sequence is the encoding of its bytes if and only if every adjacent pair
encodes to itself (Berglund and van der Merwe, 2023). The window at a split is re-encoded and
doubled until its first and last tokens are unchanged, at which point this holds for all pairs.

Leaves from many texts are batched so that the within-match level can be vectorized
(``bulk_pairs``). Long matches, windows between leaves and small batches are encoded word by word.
"""

import base64
import heapq
import os
import weakref
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property
from itertools import batched, chain, tee
from pathlib import Path
from typing import NamedTuple

import numpy as np
import regex

from tallyspan.llm.bulk_pairs import BatchEncoder

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern for the rank files. The safe boundaries are valid for this pattern only.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_SAFE_BOUNDARY_PATTERN = r"(?<=\S)(?=\s)|(?<=\p{L})(?=\P{L})|(?<=\p{N})(?=\P{N})"

_SPLIT_RE = regex.compile(SPLIT_PATTERN)
_FIRST_BOUNDARY_RE = regex.compile(_SAFE_BOUNDARY_PATTERN)
_LAST_BOUNDARY_RE = regex.compile(_SAFE_BOUNDARY_PATTERN, regex.REVERSE)

_MAX_CACHE_KEY_LENGTH = 64
_DECODE_LEAF_SIZE = 4096
# Maximum characters per batch of leaves, to bound memory usage.
_BATCH_CHARS = 2**21
# Below this many characters, the fixed overhead of vectorized encoding outweighs the speedup.
_BULK_CHARS = 2**14


class Span(NamedTuple):
    """Partially encoded text: final packed ``ids`` between an unencoded ``head`` and ``tail``.

    Text with no safe boundary is all ``head``. ``Span("")`` is the identity of ``Tokenizer.join``.
    """

    head: str
    ids: bytes | None = None
    tail: str = ""


# The start and end of a text are safe boundaries.
_BOUNDARY_SPAN = Span("", b"")


class _BoundedCache(dict):
    """A cache of a method's results for short keys, cleared when full."""

    def __init__(self, method: Callable, max_entries: int):
        self.entries = max_entries
        # Avoid a reference cycle so the cache is freed when the task ends, without waiting for GC.
        self.function = method.__func__
        self.owner = weakref.ref(method.__self__)

    def __missing__(self, key):
        value = self.function(self.owner(), key)
        if len(self) >= self.entries:
            self.clear()
        if len(key) <= _MAX_CACHE_KEY_LENGTH:
            self[key] = value
        return value


class Tokenizer:
    """A byte-level BPE tokenizer whose ids are merge ranks. Leaf sizes do not affect the output.

    ``special`` tokens get the ids after the ranks. They can be decoded, but encoding never
    produces them. Each task caches up to ``memo_entries`` encoded words, at about 300 bytes each.
    """

    def __init__(
        self,
        tokens: Sequence[bytes],
        special: Sequence[str] = (),
        leaf_chars: int = 2048,
        leaf_bytes: int = 6,
        memo_entries: int = 340_000,
    ):
        if len({token for token in tokens if len(token) == 1}) < 256:
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        if min(leaf_chars, leaf_bytes) < 1:
            raise ValueError("leaves must hold at least one character or byte")
        self.tokens = tuple(tokens)
        self.special = tuple(special)
        self.leaf_chars = leaf_chars
        self.leaf_bytes = leaf_bytes
        self.memo_entries = memo_entries

    @classmethod
    def load(cls, path: str | os.PathLike | None = None, **options) -> "Tokenizer":
        """Load a ``<base64 token> <rank>`` file, by default ``DEFAULT_RANKS`` in TOKENIZER_DIR."""
        path = Path(path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_RANKS)
        lines = filter(None, map(bytes.split, path.read_bytes().splitlines()))
        by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
        if by_rank.keys() != set(range(len(by_rank))):
            raise ValueError(f"the ranks in {path} must count up from 0 without gaps")
        return cls([by_rank[rank] for rank in range(len(by_rank))], **options)

    def __reduce__(self):
        """Serialize the vocabulary and settings for executors, without derived tables or caches."""
        sizes = self.leaf_chars, self.leaf_bytes, self.memo_entries
        return type(self), (self.tokens, self.special, *sizes)

    def special_id(self, token: str) -> int:
        return len(self.tokens) + self.special.index(token)

    def encode(self, text: str | bytes) -> np.ndarray:
        """Encode a text to token ids. Invalid UTF-8 bytes are accepted and round-trip unchanged."""
        return next(self.encode_all([text]))

    def encode_all(self, texts: Iterable[str | bytes]) -> Iterator[np.ndarray]:
        """Encode each text, reading ahead one batch of leaves. Faster than repeated ``encode``."""
        strings = (
            t.decode(errors="surrogateescape") if isinstance(t, bytes) else t
            for t in texts
        )
        for span in self._spans(strings):
            yield np.frombuffer(
                self.join(self.join(_BOUNDARY_SPAN, span), _BOUNDARY_SPAN).ids, "<i4"
            )

    def decode(self, ids: np.ndarray) -> bytes:
        """Decode token ids to bytes by tree reduction. Raise ``ValueError`` for an unknown id."""
        if len(ids) > _DECODE_LEAF_SIZE:
            return self.decode(ids[: len(ids) // 2]) + self.decode(ids[len(ids) // 2 :])
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self._spellings):
            raise ValueError("a token id is null or outside the vocabulary")
        return b"".join(self._spellings[ids].tolist())

    def span(self, text: str) -> Span:
        """Encode a text fragment, leaving its context-dependent head and tail unencoded."""
        return next(self._spans([text]))

    def join(self, left: Span, right: Span) -> Span:
        """Merge two adjacent spans. This operation is associative."""
        if left.ids is None:
            return right._replace(head=left.head + right.head)
        if right.ids is None:
            return left._replace(tail=left.tail + right.head)
        window_ids = self._between_cuts(left.tail + right.head)
        return Span(left.head, left.ids + window_ids + right.ids, right.tail)

    def _spans(self, texts: Iterable[str]) -> Iterator[Span]:
        texts, lookahead = tee(texts)
        leaves = chain.from_iterable(map(self._leaves, lookahead))
        batches = batched(leaves, max(1, _BATCH_CHARS // self.leaf_chars))
        spans = chain.from_iterable(map(self._leaf_spans, batches))
        return (self._join_leaves(len(text), spans) for text in texts)

    def _leaves(self, text: str) -> list[str]:
        if len(text) <= self.leaf_chars:
            return [text]
        return self._leaves(text[: len(text) // 2]) + self._leaves(
            text[len(text) // 2 :]
        )

    def _join_leaves(self, n_chars: int, spans: Iterator[Span]) -> Span:
        """Consume and merge the leaf spans of the next text, which has ``n_chars`` characters."""
        if n_chars <= self.leaf_chars:
            return next(spans)
        left = self._join_leaves(n_chars // 2, spans)
        return self.join(left, self._join_leaves(n_chars - n_chars // 2, spans))

    def _leaf_spans(self, leaves: Sequence[str]) -> list[Span]:
        parts = [_split_leaf(leaf) for leaf in leaves]
        bodies = [body or "" for _, body, _ in parts]
        if sum(map(len, bodies)) < _BULK_CHARS:
            encoded = map(self._between_cuts, bodies)
        else:
            encoded = self._bulk.encode(bodies, self._encode_bytes)
        return [
            Span(head) if body is None else Span(head, ids, tail)
            for (head, body, tail), ids in zip(parts, encoded)
        ]

    def _between_cuts(self, text: str) -> bytes:
        matches = _SPLIT_RE.findall(text, concurrent=False)
        return b"".join(map(self._ids_of_match.__getitem__, matches))

    def _encode_match(self, match: str) -> bytes:
        return self._encode_bytes(match.encode(errors="surrogateescape"))

    def _encode_bytes(self, data: bytes) -> bytes:
        packed = self._packed_ids
        return packed.get(data) or b"".join(map(packed.__getitem__, self._reduce(data)))

    def _reduce(self, data: bytes) -> tuple[bytes, ...]:
        """Tokenize bytes from a single match by tree reduction."""
        if len(data) <= self.leaf_bytes:
            return self._merged[data]
        left = self._reduce(data[: len(data) // 2])
        right = self._reduce(data[len(data) // 2 :])
        n_left = n_right = 1
        while True:
            window = self._merged[b"".join(left[-n_left:] + right[:n_right])]
            left_stable = n_left >= len(left) or window[0] == left[-n_left]
            right_stable = n_right >= len(right) or window[-1] == right[n_right - 1]
            if left_stable and right_stable:
                return left[:-n_left] + window + right[n_right:]
            n_left = n_left if left_stable else 2 * n_left
            n_right = n_right if right_stable else 2 * n_right

    def _merge(self, data: bytes) -> tuple[bytes, ...]:
        """Apply standard BPE: repeatedly merge the lowest-ranked pair, leftmost first on ties."""
        get_rank, n = self._ranks.get, len(data)
        # Tokens are indexed by start offset. An end of 0 marks a token merged into its predecessor.
        ends = list(range(1, n + 1))
        prev_pos = list(range(-1, n))
        ranks = [get_rank(data[i : i + 2]) for i in range(n - 1)]
        heap = [
            (rank, i, i + 1, i + 2) for i, rank in enumerate(ranks) if rank is not None
        ]
        heapq.heapify(heap)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if ends[start] != middle or ends[middle] != end:
                continue
            ends[start], ends[middle], prev_pos[end] = end, 0, start
            if start and (rank := get_rank(data[prev_pos[start] : end])) is not None:
                heapq.heappush(heap, (rank, prev_pos[start], start, end))
            if end < n and (rank := get_rank(data[start : ends[end]])) is not None:
                heapq.heappush(heap, (rank, start, end, ends[end]))
        return tuple([data[start:end] for start, end in enumerate(ends) if end])

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        return {token: rank for rank, token in enumerate(self.tokens)}

    @cached_property
    def _packed_ids(self) -> dict[bytes, bytes]:
        return {
            token: rank.to_bytes(4, "little") for token, rank in self._ranks.items()
        }

    @cached_property
    def _spellings(self) -> np.ndarray:
        return np.array([*self.tokens, *map(str.encode, self.special)], object)

    @cached_property
    def _bulk(self) -> BatchEncoder:
        return BatchEncoder(self._ranks, self.leaf_bytes)

    @cached_property
    def _ids_of_match(self) -> _BoundedCache:
        return _BoundedCache(self._encode_match, self.memo_entries)

    @cached_property
    def _merged(self) -> _BoundedCache:
        return _BoundedCache(self._merge, self.memo_entries)


def _split_leaf(text: str) -> tuple[str, str | None, str]:
    """Split a leaf into ``(head, body, tail)`` at its first and last safe boundaries, if any."""
    if not (boundary := _FIRST_BOUNDARY_RE.search(text)):
        return text, None, ""
    first = boundary.start()
    last = _LAST_BOUNDARY_RE.search(text).start()
    return text[:first], text[first:last], text[last:]
