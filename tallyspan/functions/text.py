"""Column expressions for splitting text into lines and words."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    encode,
    length,
    lit,
    octet_length,
    rtrim,
    shiftright,
    split,
    startswith,
    when,
)


def lines(text: Column | str) -> Column:
    """Split text on CRLF, CR or LF, preserving empty lines, including a trailing one."""
    return split(text, r"\r\n|\r|\n")


def words(line: Column | str) -> Column:
    """Split a line into words on single spaces, without normalization.

    Trailing empty strings are dropped; other empty strings count as words. An empty line yields
    one empty word, while a line containing only spaces yields none.
    """
    trimmed = rtrim(line)
    only_spaces = startswith(line, lit(" ")) & (trimmed == "")
    return when(only_spaces, array().cast("array<string>")).otherwise(
        split(trimmed, " ")
    )


def word_length(word: Column | str) -> Column:
    """Return the length in UTF-16 code units. Characters above U+FFFF count as two."""
    # These characters take four UTF-8 bytes, so a byte-length check avoids re-encoding most words.
    may_have_surrogates = octet_length(word) - length(word) >= 3
    code_units = shiftright(octet_length(encode(word, "UTF-16BE")), 1)
    return when(may_have_surrogates, code_units).otherwise(length(word))
