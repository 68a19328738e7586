"""Column expressions for text processing."""

from collections.abc import Callable
from string import whitespace

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it per element in a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def is_blank(text: Column) -> Column:
    """Return whether a text is empty or contains only ASCII whitespace."""
    return F.ltrim(text, F.lit(whitespace)) == ""


def word_shingles(text: Column, width: int) -> Column:
    """Return the ``width``-word shingles of a text delimited by single spaces. Shorter texts yield one shingle."""

    def build_shingles(words: Column) -> Column:
        # Avoid ``slice``: inside a lambda it would copy the whole array for every shingle.
        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - width, F.lit(0)))
        return F.transform(
            starts,
            lambda start: F.concat_ws(
                " ", *(F.get(words, start + i) for i in range(width))
            ),
        )

    return let(F.split(text, " "), build_shingles)


def character_shingles(text: Column, width: int) -> Column:
    """Return the ``width``-character shingles of a text. Shorter texts yield one shingle."""
    shingles = F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{width}}}))."), 1)
    return F.when(F.length(text) < width, F.array(text)).otherwise(shingles)


def shingle_hashes(encoded_text: Column, width: int, bytes_each: int) -> Column:
    """Hash each of the ``character_shingles`` of a text encoded with ``bytes_each`` bytes per character."""

    def hash_shingles(content: Column) -> Column:
        last_start = F.greatest(F.length(content) - bytes_each * width + 1, F.lit(1))
        starts = F.sequence(F.lit(1), last_start, F.lit(bytes_each))
        return F.transform(
            starts,
            lambda start: F.xxhash64(F.substring(content, start, bytes_each * width)),
        )

    return let(encoded_text, hash_shingles)
