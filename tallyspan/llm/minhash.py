"""MinHash sketching and exact comparison of word shingle sets."""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest, xxh3_128_digest

SKETCH_SIZE = 128
SKETCH_SCHEMA = "size bigint, digest binary, roots array<bigint>, sketch binary"

# Tree depth assumed when computing how many trees are needed to reach the target recall.
_PLANNED_DEPTH = 4
_CELLS_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class MinHash:
    """MinHash tuned to find pairs at Jaccard similarity ``threshold`` with the given ``recall``."""

    shingle_words: int
    threshold: float
    recall: float
    seed: int

    @cached_property
    def n_trees(self) -> int:
        """Number of trees needed to miss a pair at the threshold at most at half the allowed rate.

        The root splits on one MinHash value and each deeper node on 1 / ``threshold`` values on
        average, so such a pair is expected to share exactly one child of each node it shares.
        """
        extra_prob, n_hashes = math.modf(1 / self.threshold)
        survival_prob = 1.0
        for _ in range(_PLANNED_DEPTH - 1):
            miss_prob = 1 - self.threshold * survival_prob
            survival_prob = 1 - miss_prob**n_hashes * (
                1 - extra_prob + extra_prob * miss_prob
            )
        miss_prob = 1 - self.threshold * survival_prob
        return math.ceil(math.log((1 - self.recall) / 2, miss_prob)) if miss_prob else 1

    @cached_property
    def min_agreement(self) -> int:
        """Minimum matching sketch positions. Uses the other half of the false-negative budget."""
        n, p = SKETCH_SIZE, self.threshold
        cdf = accumulate(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(tail_prob <= (1 - self.recall) / 2 for tail_prob in cdf)

    def sketch(self, text: bytes) -> tuple[int, bytes, np.ndarray, bytes]:
        """Return the size, 128-bit digest and MinHash values of a text's shingle set.

        There is one 64-bit value per tree root, followed by ``SKETCH_SIZE`` 16-bit values.
        """
        shingles = self._shingle_hashes(text)
        if not len(shingles):
            return 0, b"", np.empty(0, np.int64), b""
        root_multipliers, sketch_multipliers = self._multipliers
        roots, min_hashes = [], []
        for start in range(
            0, len(shingles), batch_size := _CELLS_PER_BATCH // SKETCH_SIZE
        ):
            batch = shingles[start : start + batch_size]
            roots.append((root_multipliers * batch).min(axis=1))
            min_hashes.append(
                (sketch_multipliers * (batch >> 32).astype(np.uint32)).min(axis=1)
            )
        roots = np.min(roots, axis=0).view(np.int64)
        min_hashes = np.min(min_hashes, axis=0).astype("<u2")
        return len(shingles), xxh3_128_digest(shingles), roots, min_hashes.tobytes()

    def _shingle_hashes(self, text: bytes) -> np.ndarray:
        word_hashes = np.fromiter(map(xxh3_64_intdigest, _split_words(text)), np.uint64)
        if not len(word_hashes):
            return word_hashes
        width = min(self.shingle_words, len(word_hashes))
        hashes = np.zeros(len(word_hashes) - width + 1, np.uint64)
        for offset in range(width):
            hashes = (
                hashes ^ word_hashes[offset : offset + len(hashes)]
            ) * 0x9E3779B97F4A7C15
            hashes ^= hashes >> 32
        hashes.sort()
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]

    @cached_property
    def _multipliers(self) -> tuple[np.ndarray, np.ndarray]:
        """Random odd multipliers, each defining a permutation of the hash space."""
        rng = np.random.default_rng(self.seed)
        sketch_multipliers = rng.integers(
            1 << 32, size=(SKETCH_SIZE, 1), dtype=np.uint32
        )
        return (
            rng.integers(1 << 64, size=(self.n_trees, 1), dtype=np.uint64) | 1,
            sketch_multipliers | 1,
        )


def sketch_matrix(sketches: pa.Array) -> np.ndarray:
    """Decode binary sketches into a matrix with one row of MinHash values per sketch."""
    return np.frombuffer(b"".join(sketches.to_pylist()), "<u2").reshape(-1, SKETCH_SIZE)


def count_sketch_matches(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Count the matching positions between each sketch in ``a`` and each sketch in ``b``."""
    b_transposed = np.ascontiguousarray(b.T)
    batches = np.array_split(a, 1 + len(a) * b.size // _CELLS_PER_BATCH)
    match_masks = (
        (batch[:, :, None] == b_transposed).view(np.uint8) for batch in batches
    )
    return np.concatenate([mask.sum(axis=1, dtype=np.uint8) for mask in match_masks])


def count_shared_shingles(texts: list[bytes], shingle_words: int) -> np.ndarray:
    """Return the exact pairwise counts of shared shingles, with the set sizes on the diagonal."""
    text_ids, shingle_ids = _assign_shingle_ids(texts, shingle_words)
    n = len(texts)
    set_sizes = np.bincount(text_ids, minlength=len(texts))
    is_shared = np.bincount(shingle_ids)[shingle_ids] > 1
    text_ids = text_ids[is_shared]
    columns = np.unique(shingle_ids[is_shared], return_inverse=True)[1]
    overlaps = np.zeros((n, n), np.int64)
    batch_size = min(_CELLS_PER_BATCH // n, columns.max(initial=0)) + 1
    for start in range(0, columns.max(initial=-1) + 1, batch_size):
        batch = slice(*np.searchsorted(columns, [start, start + batch_size]))
        incidence = np.zeros((n, batch_size), np.float32)
        incidence[text_ids[batch], columns[batch] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(overlaps, set_sizes)
    return overlaps


def _assign_shingle_ids(
    texts: list[bytes], shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (text id, shingle id) pairs sorted by shingle. Ids are exact, not hashed."""
    words, starts, text_ids = [], [], []
    for text_id, text_words in enumerate(map(_split_words, texts)):
        # Pad short texts to one shingle. Real words are never empty, so padding cannot collide.
        text_words += [b""] * (shingle_words - len(text_words)) * bool(text_words)
        starts.append(
            len(words) + np.arange(max(0, len(text_words) - shingle_words + 1))
        )
        text_ids.append(np.full(len(starts[-1]), text_id))
        words += text_words
    word_ids = pa.array(words, pa.large_binary()).dictionary_encode().indices.to_numpy()
    starts = np.concatenate(starts)
    shingle_ids = word_ids[starts].astype(np.int64)
    for offset in range(1, shingle_words):
        shingle_ids = np.unique(
            shingle_ids * len(word_ids) + word_ids[starts + offset], return_inverse=True
        )[1]
    pairs = np.sort(shingle_ids * len(texts) + np.concatenate(text_ids))
    shingle_ids, text_ids = np.divmod(
        pairs[np.diff(pairs, prepend=-1) != 0], len(texts)
    )
    return text_ids, shingle_ids


def _split_words(text: bytes) -> list[bytes]:
    """Lowercase and split into words. On bytes, only ASCII letters and whitespace are affected."""
    return text.lower().split()
