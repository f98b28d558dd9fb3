"""Vectorized BPE tree reduction (see ``byte_pairs``) over the pre-tokenizer matches of many texts.

Words are never materialized as Python objects. The distinct matches are concatenated into one
array, and each tree node or window is a range of it. An encoding stores each token's id at the
offset of its first byte, and ``_NO_TOKEN`` elsewhere.
"""

from collections.abc import Callable, Sequence
from functools import cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex

_NO_TOKEN = -1
_NO_RANK = 2**31 - 1
# Each step merges one pair per range, which would take quadratic time for a long range.
_LONGEST_MATCH = 256

_OTHER, _LETTER, _DIGIT, _WHITE = range(4)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


class BatchEncoder:
    """A vectorized BPE encoder that stores its vocabulary as arrays."""

    def __init__(self, ranks: dict[bytes, int], leaf_bytes: int):
        merges = {
            left << 32 | right: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if (left := ranks.get(token[:split])) is not None
            and (right := ranks.get(token[split:])) is not None
        }
        self.pairs = pd.Index(np.fromiter(merges, np.int64))
        # Looking up a missing pair returns -1, which selects the trailing _NO_RANK.
        self.pair_ranks = np.array([*merges.values(), _NO_RANK])
        self.tokens = pa.array(ranks.keys(), pa.large_binary())
        self.ids = pa.array(ranks.values())
        self.byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        self.leaf_bytes = leaf_bytes

    def encode(
        self, texts: Sequence[str], encode_long: Callable[[bytes], bytes]
    ) -> list[bytes]:
        """Return packed token ids for texts that end at safe boundaries.

        Long matches fall back to ``encode_long``.
        """
        matches, text_offsets = pretokenize(texts)
        matches = matches.dictionary_encode()
        ids = self._encode_matches(matches.dictionary, encode_long).take(
            matches.indices
        )
        flat_ids = ids.values.to_numpy()
        offsets = ids.offsets.to_numpy()[text_offsets]
        return [
            flat_ids[start:end].astype("<i4").tobytes()
            for start, end in pairwise(offsets)
        ]

    def _encode_matches(
        self, matches: pa.Array, encode_long: Callable[[bytes], bytes]
    ) -> pa.Array:
        data, offsets = _flatten_binary_array(matches)
        starts, ends = offsets[:-1], offsets[1:]
        encoding = np.full(len(data), _NO_TOKEN, np.int32)
        encoding[starts] = self.ids.take(pc.index_in(matches, self.tokens)).fill_null(
            _NO_TOKEN
        )
        needs_bpe = encoding[starts] == _NO_TOKEN
        is_long = ends - starts > _LONGEST_MATCH
        for start, end in zip(starts[needs_bpe & is_long], ends[needs_bpe & is_long]):
            ids = np.frombuffer(encode_long(data[start:end].tobytes()), "<i4")
            encoding[start : start + len(ids)] = ids
        # Encode short matches last: a window locates the end of its match by the following token.
        self._reduce(
            data, starts[needs_bpe & ~is_long], ends[needs_bpe & ~is_long], encoding
        )
        token_starts = np.flatnonzero(encoding != _NO_TOKEN)
        return pa.LargeListArray.from_arrays(
            token_starts.searchsorted(offsets), encoding[token_starts]
        )

    def _reduce(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        encoding: np.ndarray,
    ) -> None:
        """Encode both halves of each range into ``encoding``, then re-encode around the split."""
        is_leaf = ends - starts <= self.leaf_bytes
        self._merge_ranges(data, starts[is_leaf], ends[is_leaf], encoding)
        if is_leaf.all():
            return
        nodes = np.column_stack([starts, (starts + ends) // 2, ends])[~is_leaf]
        self._reduce(data, nodes[:, :2].ravel(), nodes[:, 1:].ravel(), encoding)
        token_starts = np.append(np.flatnonzero(encoding != _NO_TOKEN), len(data))
        child_ids = encoding[token_starts[:-1]]
        first, split, last = token_starts.searchsorted(nodes).T
        low, high = split - 1, split + 1
        while len(split):
            # Windows only grow, so each one fully overwrites the previous window's output.
            self._merge_ranges(data, token_starts[low], token_starts[high], encoding)
            left_changed = (low > first) & (
                encoding[token_starts[low]] != child_ids[low]
            )
            right_changed = (high < last) & (
                encoding[token_starts[high - 1]] != child_ids[high - 1]
            )
            low = np.maximum(first, low - left_changed * (split - low))
            high = np.minimum(last, high + right_changed * (high - split))
            changed = np.flatnonzero(left_changed | right_changed)
            first, low, split, high, last = (
                arr[changed] for arr in (first, low, split, high, last)
            )

    def _merge_ranges(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        encoding: np.ndarray,
    ) -> None:
        """Write each range's standard BPE tokens into ``encoding``, deduplicating ranges first."""
        sizes = ends - starts
        byte_indices = _ranges_to_indices(starts, sizes)
        ranges = _to_binary_array(
            data[byte_indices], np.append(0, sizes.cumsum())
        ).dictionary_encode()
        distinct, offsets = _flatten_binary_array(ranges.dictionary)
        source_indices = _ranges_to_indices(offsets[ranges.indices.to_numpy()], sizes)
        encoding[byte_indices] = self._merge(distinct, offsets)[source_indices]

    def _merge(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Repeatedly merge the lowest-ranked pair in each range, taking the leftmost on ties."""
        # Prefix each range with a sentinel that cannot merge with any token.
        ids = np.insert(self.byte_ids[data], offsets[:-1], _NO_TOKEN)
        active_offsets = sentinel_indices = offsets[:-1] + np.arange(len(offsets) - 1)
        positions = np.arange(len(ids))
        prev_pos = np.roll(positions, 1)
        next_pos = np.roll(positions, -1)

        def get_priority(left: np.ndarray) -> np.ndarray:
            pair_indices = self.pairs.get_indexer(ids[left] << 32 | ids[next_pos[left]])
            return self.pair_ranks[pair_indices] << 32 | left

        priorities = get_priority(positions)
        while len(active_offsets):
            best = np.minimum.reduceat(priorities, active_offsets)
            can_merge = best < _NO_RANK << 32
            active_offsets = active_offsets[can_merge]
            best = best[can_merge]
            left = best & 0xFFFFFFFF
            right = next_pos[left]
            ids[left], ids[right], priorities[right] = (
                best >> 32,
                _NO_TOKEN,
                _NO_RANK << 32,
            )
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            changed = np.concatenate([prev_pos[left], left])
            priorities[changed] = get_priority(changed)
        return np.delete(ids, sentinel_indices)


def pretokenize(texts: Sequence[str]) -> tuple[pa.Array, np.ndarray]:
    """Return the ``SPLIT_PATTERN`` matches as bytes, and each text's offsets into the matches."""
    joined = "".join(texts)
    text_offsets = np.cumsum([0, *map(len, texts)])
    code_points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4")
    categories, widths = (table.take(code_points) for table in _character_tables())
    is_text_boundary = np.zeros(len(code_points) + 1, bool)
    is_whitespace = categories == _WHITE
    is_text_boundary[text_offsets] = True

    # A match is a run of one character category. Whitespace followed by other text excludes its
    # last character: a space starts the next match, and any other whitespace is its own match.
    is_start = is_text_boundary.copy()
    is_start[1:-1] |= (categories[1:] != categories[:-1]) & (
        code_points[:-1] != ord(" ")
    )
    is_start[:-2] |= is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_boundary[1:-1]
    apostrophes = np.flatnonzero(is_start[:-1] & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        ends = apostrophes + 1
        for letter in suffix:
            ends = ends[~is_text_boundary[ends]]
            ends = ends[code_points[ends] == ord(letter)] + 1
        is_start[ends - len(suffix)], is_start[ends] = False, True

    starts = np.flatnonzero(is_start)
    byte_offsets = np.zeros(len(is_start), np.int64)
    widths.cumsum(dtype=np.int64, out=byte_offsets[1:])
    matches = _to_binary_array(
        joined.encode(errors="surrogateescape"), byte_offsets[starts]
    )
    return matches, starts.searchsorted(text_offsets)


@cache
def _character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Return each code point's category and UTF-8 width. Surrogates count as one escaped byte."""
    all_chars = (
        np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "surrogatepass")
    )
    categories = np.full(len(all_chars), _OTHER, np.uint8)
    widths = np.ones(len(all_chars), np.uint8)
    for category, pattern in (
        (_LETTER, r"\p{L}+"),
        (_DIGIT, r"\p{N}+"),
        (_WHITE, r"\s+"),
    ):
        for match in regex.finditer(pattern, all_chars):
            categories[match.start() : match.end()] = category
    widths[0x80:], widths[0x800:], widths[0x10000:], widths[0xD800:0xE000] = 2, 3, 4, 1
    return categories, widths


def _ranges_to_indices(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.arange(sizes.sum()) + np.repeat(starts + sizes - sizes.cumsum(), sizes)


def _to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    offsets = np.append(0, pc.binary_length(values).to_numpy().cumsum())
    return np.frombuffer(values.buffers()[2] or b"", np.uint8, offsets[-1]), offsets
