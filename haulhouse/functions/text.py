"""String cleaning functions. Trimming removes only leading and trailing spaces, not tabs or non-breaking spaces."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    initcap,
    lit,
    lower,
    trim,
    try_element_at,
    upper,
)

_WHITESPACE_PATTERN = r"[ \t\r\n]*+"


@dataclass(frozen=True)
class Vocabulary:
    """The allowed values of a column, and a mapping from variant spellings to those values."""

    words: tuple[str, ...]
    variants: Mapping[str, str] = field(default_factory=dict)


def anchor_pattern(pattern: str) -> str:
    """Anchor a regex to match the entire value, ignoring surrounding spaces, tabs and line breaks."""
    return rf"^{_WHITESPACE_PATTERN}(?:{pattern}){_WHITESPACE_PATTERN}\z"


def quoted(name: str) -> str:
    """Quote a column name with backticks so that dots, spaces and keywords are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def clean_text(cell: Column) -> Column:
    """Trim leading and trailing spaces."""
    return trim(cell)


def clean_identifier(cell: Column) -> Column:
    """Trim and uppercase an ID, plate or licence number."""
    return upper(trim(cell))


def clean_email(cell: Column) -> Column:
    """Trim and lowercase an email address without validating it."""
    return lower(trim(cell))


def title_case(cell: Column) -> Column:
    """Trim, then capitalize each space-separated word."""
    return initcap(trim(cell))


def standardize(cell: Column, vocabulary: Vocabulary) -> Column:
    """Map known spellings to their canonical value, ignoring case. Other values pass through unchanged."""
    spellings = {word: word for word in vocabulary.words} | dict(vocabulary.variants)
    uppercase_lookup = {spelling.upper(): word for spelling, word in spellings.items()}
    return coalesce(_map_values(upper(cell), uppercase_lookup), cell)


def decode(cell: Column, codes: Mapping[str, str]) -> Column:
    """Replace exact matches in ``codes`` with their mapped values. Other values pass through unchanged."""
    return coalesce(_map_values(cell, codes), cell)


def fill_null(cell: Column, default: object) -> Column:
    """Replace nulls with ``default``."""
    return coalesce(cell, lit(default))


def _map_values(key: Column, mapping: Mapping[str, str]) -> Column:
    return try_element_at(
        create_map(*(lit(text) for pair in mapping.items() for text in pair)), key
    )
