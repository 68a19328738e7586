"""Identifier validation, log message formatting, and normalization for name and address matching."""

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# A table or column name that is safe in SQL text and in a path.
IDENTIFIER = "[A-Za-z_][A-Za-z0-9_]*"

NO_SIGNATURE = "(none)"

# Maps accented lowercase Latin letters to their ASCII base letters.
_UNACCENTED_LETTERS = {
    letter: bare
    for letter in map(chr, [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)])
    if letter.islower() and (bare := unicodedata.normalize("NFD", letter)[0]).isascii()
}


def validate_identifier(name: str) -> str:
    """``name`` itself, or a ``ValueError`` if it is not a plain identifier."""
    if not re.fullmatch(IDENTIFIER, name):
        raise ValueError(f"{name!r} is not a plain identifier")
    return name


def validate_table_name(name: str) -> str:
    """Return ``name`` if it is a valid ``table`` or ``schema.table`` name, otherwise raise ``ValueError``."""
    for part in name.split(".", 1):
        validate_identifier(part)
    return name


def is_identifier(text: Column) -> Column:
    """Check whether the entire string is a valid identifier. Returns false for null."""
    return text.isNotNull() & text.rlike(rf"\A{IDENTIFIER}\z")


def is_qualified_name(text: Column) -> Column:
    """Check whether the entire string is a valid ``schema.table`` name. Returns false for null."""
    return text.isNotNull() & text.rlike(rf"\A{IDENTIFIER}\.{IDENTIFIER}\z")


def format_timestamp_seconds(column: str) -> Column:
    """Format a TIMESTAMP_NTZ as ``yyyy-MM-dd HH:mm:ss``, truncated to seconds, regardless of session time zone."""
    return F.expr(f"substring_index(string({column}), '.', 1)")


def error_signature(column: str | Column) -> Column:
    """Return the first line of an error message with numbers masked, for grouping recurring errors."""
    first_line = F.regexp_extract(column, r"\A[^\r\n]*", 0)
    masked = F.trim(F.regexp_replace(first_line, "[0-9]+", "#"))
    return F.coalesce(F.nullif(masked, F.lit("")), F.lit(NO_SIGNATURE))


def normalize_words(text: Column) -> Column:
    """Tokenize text into lowercase words, stripping Latin accents and punctuation."""
    unaccented = F.translate(
        F.lower(text),
        "".join(_UNACCENTED_LETTERS),
        "".join(_UNACCENTED_LETTERS.values()),
    )
    normalized = F.regexp_replace(unaccented, r"\p{InCombiningDiacriticalMarks}", "")
    return F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def drop_abbreviations_sql(words: str) -> str:
    """Build SQL that drops the words of a name that are an initial or prefix of another of its words."""
    abbreviations = "filter(sorted, (word, i) -> startswith(get(sorted, i + 1), word))"
    return f"array_except({words}, transform(array(sort_array(array_distinct({words}))), sorted -> {abbreviations})[0])"


def letter_hash_sums_sql(words: str) -> str:
    """Build SQL for an array of the sum of a name's letter hashes, then that sum minus each distinct letter's hash.

    Two names share one of these values if they differ by a single deletion, substitution or transposition,
    regardless of word order or spacing. The cost is linear in the length of the name.
    """
    finish_lambda = "total -> array_prepend(transform(array_distinct(letters), letter -> total - hash(letter)), total)"
    hash_sums = f"aggregate(letters, 0L, (total, letter) -> total + hash(letter), {finish_lambda})"
    return f"transform(array(regexp_extract_all(array_join({words}, ''), '.', 0)), letters -> {hash_sums})[0]"


def within_one_typo_sql(left_words: str, right_words: str) -> str:
    """Build SQL that checks whether two word arrays differ by at most one typo, ignoring word order."""
    left_text = f"array_join(array_except({left_words}, {right_words}), '')"
    right_only = f"array_except({right_words}, {left_words})"
    transposed = "levenshtein(own, other, 2) = 2 AND sort_array(split(own, '')) = sort_array(split(other, ''))"
    candidates = (
        f"array(array_join({right_only}, ''), array_join(reverse({right_only}), ''))"
    )
    return f"exists(array({left_text}), own -> exists({candidates}, other -> levenshtein(own, other, 1) >= 0 OR {transposed}))"
