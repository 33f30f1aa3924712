"""Normalize sheet names and headers, both as column values and as DataFrame column names."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    create_map,
    lit,
    lower,
    replace,
    try_element_at,
)

# The characters with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def normalize_name(name: Column) -> Column:
    """Trim surrounding Unicode whitespace and lowercase the name. Inner spaces are preserved."""
    return lower(btrim(name, lit(WHITESPACE)))


def standardize_name(name: Column, aliases: Mapping[str, str]) -> Column:
    """Normalize a name, replace each space with an underscore, then apply any matching alias."""
    normalized = replace(normalize_name(name), lit(" "), lit("_"))
    return coalesce(apply_mapping(normalized, aliases), normalized)


def normalize_header(name: str) -> str:
    """Apply the `normalize_name` rules to a Python string."""
    return name.strip(WHITESPACE).lower()


def standardize_header(name: str, aliases: Mapping[str, str]) -> str:
    """Apply the `standardize_name` rules to a Python string."""
    normalized = normalize_header(name).replace(" ", "_")
    return aliases.get(normalized, normalized)


def apply_mapping(key: Column, mapping: Mapping[str, str]) -> Column:
    """Look up a key in a small static mapping; null if it is not found."""
    map_col = create_map(*(lit(item) for entry in mapping.items() for item in entry))
    return try_element_at(map_col.cast("map<string,string>"), key)
