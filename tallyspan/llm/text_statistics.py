"""Language-agnostic document features for distinguishing prose from low-quality text."""

import math
import operator
import string
from collections import Counter

import numpy as np

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_ends": b"\r\n",
    "stops": b".,;:",
    "exclamations": b"!?",
    "quotes_and_brackets": b"\"'-()[]{}<>",
    "symbols": b"#$%&*+/=@\\^_`|~",
    "beyond_ascii": bytes(range(128, 256)),
}
_IN_CLASS = np.array(
    [
        [byte in byte_class for byte in range(256)]
        for byte_class in _BYTE_CLASSES.values()
    ]
)
_SENTENCE_ENDS = (b".", b"!", b"?", b'"')

FEATURE_NAMES = (
    *_BYTE_CLASSES,
    "byte_entropy",
    "log_words",
    "log_word_length",
    "log_line_length",
    "repeated_words",
    "top_word_repeats",
    "doubled_words",
    "repeated_word_pairs",
    "repeated_lines",
    "unfinished_lines",
)


def text_statistics(text: bytes) -> list[float]:
    """Compute the features in ``FEATURE_NAMES``. All but the entropy and log features are ratios."""
    words = text.lower().split()
    if not words:
        return [0.0] * len(FEATURE_NAMES)
    byte_freqs = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / len(text)
    nonzero_freqs = byte_freqs[byte_freqs > 0]
    lines = list(filter(None, map(bytes.strip, text.splitlines())))
    word_counts = Counter(words)
    n_words = len(words)
    next_words = words[1:]
    return [
        *(_IN_CLASS * byte_freqs).sum(axis=1),
        -(nonzero_freqs * np.log2(nonzero_freqs)).sum(),
        math.log(n_words),
        math.log(len(text) / n_words),
        math.log(n_words / len(lines)),
        1 - len(word_counts) / n_words,
        (max(word_counts.values()) - 1) / n_words,
        sum(map(operator.eq, words, next_words)) / n_words,
        (n_words - 1 - len(set(zip(words, next_words)))) / n_words,
        1 - len(set(lines)) / len(lines),
        sum(not line.endswith(_SENTENCE_ENDS) for line in lines) / len(lines),
    ]
