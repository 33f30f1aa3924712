"""Column expressions shared by the corpus operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    make_valid_utf8,
    sequence,
    sha2,
    size,
    transform,
    translate,
    unhex,
)

SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"


def sanitize_text(name: str = "text") -> Column:
    """Return a text column, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(name).cast("string")), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def sha256_digest(text: Column) -> Column:
    """Return the SHA-256 digest of a text as a 32-byte binary value."""
    return unhex(sha2(text, 256))


def temp_column_name(df: DataFrame, label: str) -> str:
    """Return a temporary column name that does not collide with any in ``df``, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{label}"
    while name in existing_names:
        name = f"_{name}"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if it is referenced repeatedly."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def array_length(array: Column | str) -> Column:
    """Return the size of an array as a bigint."""
    return size(array).cast("bigint")


def word_ngrams(words: Column, n: Column | int) -> Column:
    """Return all word n-grams as space-separated strings. Requires at least ``n`` words."""
    starts = sequence(lit(1), size(words) - n + 1)
    return transform(starts, lambda start: concat_ws(" ", F.slice(words, start, n)))
