"""String and array column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    transform,
    translate,
    try_element_at,
    when,
)

MISSING_LABEL = "nan"

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long strings.
_PADDING = r"(?U)\A\s++|(?<!\s)\s++\z"
_QUOTED = r"""(?:'[^']*+'|"[^"]*+")"""
_LIST_LITERAL = rf"(?U)\A\s*+\[\s*+(?:{_QUOTED}\s*+(?:,\s*+{_QUOTED}\s*+)*+)?\]\s*+\z"
_LIST_ELEMENT = r"""(?s)(['"])(.*?)\1"""


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` would leave tabs and non-breaking spaces."""
    return regexp_replace(text, _PADDING, "")


def normalize_text(text: Column | str) -> Column:
    """Strip surrounding whitespace and convert to lowercase."""
    return lower(strip(text))


def parse_interests(text: Column | str) -> Column:
    """Parse a list literal such as ``['tea', "kids' crafts"]``. Null or malformed input returns an empty array."""
    elements = regexp_extract_all(text, lit(_LIST_ELEMENT), 2)
    return when(regexp_like(text, lit(_LIST_LITERAL)), elements).otherwise(array())


def normalize_interests(interests: Column | str) -> Column:
    """Strip and lowercase each interest and replace hyphens with spaces. Duplicates are preserved."""
    return transform(
        interests, lambda interest: translate(normalize_text(interest), "-", " ")
    )


def first_image(images: Column | str) -> Column:
    """Return the first image URL in the array, or null if there is none."""
    return try_element_at(images, lit(1))


def feature_token(prefix: str, value: Column | str) -> Column:
    """Build the token ``prefix:value``. Nulls are encoded as their own feature, ``prefix:nan``."""
    return concat(lit(f"{prefix}:"), coalesce(value, lit(MISSING_LABEL)))
