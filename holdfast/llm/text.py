"""Column expressions for word tokenization and n-gram windows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def words(text: str | Column) -> Column:
    """Split text on ASCII whitespace. Splitting on a single character is faster than matching `WORD_PATTERN`."""
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def extract_matches(text: str | Column, pattern: str) -> Column:
    """Return an array of all matches of the regex pattern."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def windows(tokens: str, width: int) -> Column:
    """Return every sliding window of `width` tokens as an array of structs.

    An array with fewer than `width` tokens produces one null-padded window. An empty array produces no windows.
    """
    n_windows = F.greatest(F.size(tokens) - (width - 1), F.lit(1))
    return F.arrays_zip(
        *(F.slice(tokens, offset + 1, n_windows) for offset in range(width))
    )


def join_window_tokens(window: Column, width: int) -> Column:
    """Concatenate the tokens of one struct from `windows`, separated by spaces."""
    return F.concat_ws(" ", *(window[str(offset)] for offset in range(width)))
