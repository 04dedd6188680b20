"""Declarative source-to-target mappings. The same entries drive both execution and published lineage."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from enum import StrEnum
from functools import lru_cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulhouse.functions import numbers, text, times
from haulhouse.functions.text import Vocabulary, quoted
from haulhouse.operators.keys import fresh_key


class TransformKind(StrEnum):
    """The category of a transformation."""

    DIRECT = "direct"
    CONVERSION = "conversion"
    NULL_HANDLING = "null handling"
    STANDARDIZATION = "standardization"
    DERIVED = "derived"
    AGGREGATION = "aggregation"
    SURROGATE_KEY = "surrogate key"


@dataclass(frozen=True, eq=False)
class Transform:
    """A transformation from source columns to a target column, with a human-readable description."""

    kind: TransformKind
    description: str
    build: Callable[..., Column]
    data_type: str | None = None
    vocabulary: Vocabulary | None = None


@dataclass(frozen=True)
class MappingEntry:
    """The mapping for one target column. A source is an input column or the target of an earlier entry."""

    source: str | tuple[str, ...]
    transform: Transform
    target: str
    notes: str = ""

    @property
    def sources(self) -> tuple[str, ...]:
        """The source column names, always as a tuple."""
        return (self.source,) if isinstance(self.source, str) else self.source


DIRECT = Transform(TransformKind.DIRECT, "Copy unchanged", lambda col: col)
SURROGATE_KEY = Transform(
    TransformKind.SURROGATE_KEY, "Generate a unique positive key", fresh_key
)

TEXT = Transform(
    TransformKind.STANDARDIZATION, "Trim spaces", text.clean_text, "string"
)
IDENTIFIER = Transform(
    TransformKind.STANDARDIZATION,
    "Trim spaces and upper-case",
    text.clean_identifier,
    "string",
)
EMAIL = Transform(
    TransformKind.STANDARDIZATION,
    "Trim spaces and lower-case",
    text.clean_email,
    "string",
)
TITLE = Transform(
    TransformKind.STANDARDIZATION,
    "Trim spaces and capitalize each word",
    text.title_case,
    "string",
)

ID = Transform(
    TransformKind.CONVERSION,
    "Read a 64-bit id",
    partial(numbers.read_integer, data_type="bigint"),
    "bigint",
)
INTEGER = Transform(
    TransformKind.CONVERSION,
    "Read a number and cut off its fraction",
    numbers.read_integer,
    "int",
)
DECIMAL = Transform(
    TransformKind.CONVERSION,
    "Read a number to two places",
    numbers.read_decimal,
    "decimal(10,2)",
)
FLAG = Transform(
    TransformKind.CONVERSION,
    "Read a yes or no word or a number",
    numbers.read_flag,
    "boolean",
)
TIMESTAMP = Transform(
    TransformKind.CONVERSION, "Read an ISO time", times.read_timestamp, "timestamp"
)
DATE = Transform(
    TransformKind.CONVERSION, "Read the day of an ISO time", times.read_date, "date"
)


def standardize_to(vocabulary: Vocabulary) -> Transform:
    """Create a transform that standardizes spelling variants to a vocabulary's canonical values."""
    description = f"Standardize to {', '.join(vocabulary.words)}"
    build = partial(text.standardize, vocabulary=vocabulary)
    return Transform(
        TransformKind.STANDARDIZATION, description, build, "string", vocabulary
    )


def decode_status(codes: Mapping[str, str]) -> Transform:
    """Create a transform that maps status codes to their labels."""
    description = "Expand " + ", ".join(
        f"{code} to {label}" for code, label in codes.items()
    )
    return Transform(
        TransformKind.STANDARDIZATION,
        description,
        partial(text.decode, codes=codes),
        "string",
    )


def default(value: object) -> Transform:
    """Create a transform that replaces nulls with a default value."""
    return Transform(
        TransformKind.NULL_HANDLING,
        f"Use {value} for null",
        partial(text.fill_null, default=value),
    )


def derive_with(description: str, build: Callable[..., Column]) -> Transform:
    """Create a transform that derives a value from other columns of the same row."""
    return Transform(TransformKind.DERIVED, description, build)


def aggregate_with(description: str, build: Callable[..., Column]) -> Transform:
    """Create a transform that aggregates rows to the mapping's grain."""
    return Transform(TransformKind.AGGREGATION, description, build)


def apply_mapping(
    df: DataFrame,
    entries: Sequence[MappingEntry],
    grain: Sequence[str] = (),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Apply a mapping: all row-level entries in one projection, then aggregations, then surrogate keys.

    With a ``grain`` or aggregations, the result has one row per grain value and only the grain, aggregate
    and surrogate key columns. ``carry`` lists input columns to pass through unchanged. Conversions
    parse strings strictly and simply cast non-string sources.
    """
    aggregation_entries = [
        entry for entry in entries if entry.transform.kind is TransformKind.AGGREGATION
    ]
    surrogate_entries = [
        entry
        for entry in entries
        if entry.transform.kind is TransformKind.SURROGATE_KEY
    ]
    row_level_entries = [
        entry
        for entry in entries
        if entry not in aggregation_entries + surrogate_entries
    ]

    target_exprs = get_target_expressions(df, row_level_entries)
    mapped_df = df.select(*target_exprs.values(), *carry).toDF(*target_exprs, *carry)
    if aggregation_entries:
        mapped_df = mapped_df.groupBy(*grain).agg(
            *map(_build_entry_column, aggregation_entries)
        )
    elif grain:
        mapped_df = mapped_df.select(*grain).distinct()
    return (
        mapped_df.select(*map(_build_entry_column, surrogate_entries), "*")
        if surrogate_entries
        else mapped_df
    )


def build_lineage_records(
    entries: Sequence[MappingEntry], source_table: str, target_table: str
) -> list[dict[str, str | None]]:
    """Build one lineage record per mapping entry."""
    return [
        {
            "source_table": source_table,
            "source_column": ", ".join(entry.sources),
            "target_table": target_table,
            "target_column": entry.target,
            "transformation_rule": entry.transform.description,
            "data_type": entry.transform.data_type,
            "notes": entry.notes,
        }
        for entry in entries
    ]


def get_target_expressions(
    df: DataFrame, entries: Sequence[MappingEntry]
) -> dict[str, Column]:
    """Return the expression over ``df`` for each target column of the given row-level entries."""
    typed_inputs = frozenset(
        name.lower() for name, data_type in df.dtypes if data_type != "string"
    )
    return dict(_build_expressions(tuple(entries), typed_inputs))


@lru_cache(maxsize=256)
def _build_expressions(
    entries: tuple[MappingEntry, ...], typed_inputs: frozenset[str]
) -> Mapping[str, Column]:
    """Build the target expressions. Cached because each takes dozens of JVM calls and streams need them per micro-batch."""
    target_exprs: dict[str, Column] = {}
    typed_columns = set(typed_inputs)
    for entry in entries:
        kind = entry.transform.kind
        is_source_typed = entry.sources[0].lower() in typed_columns
        inputs = [
            target_exprs[name] if name in target_exprs else F.col(quoted(name))
            for name in entry.sources
        ]
        if kind is TransformKind.CONVERSION and is_source_typed:
            target_exprs[entry.target] = inputs[0].try_cast(entry.transform.data_type)
        else:
            target_exprs[entry.target] = entry.transform.build(*inputs)
        typed_columns.discard(entry.target.lower())
        if kind is TransformKind.CONVERSION or (
            is_source_typed
            and kind in (TransformKind.DIRECT, TransformKind.NULL_HANDLING)
        ):
            typed_columns.add(entry.target.lower())
    return target_exprs


def _build_entry_column(entry: MappingEntry) -> Column:
    return entry.transform.build(
        *(F.col(quoted(name)) for name in entry.sources)
    ).alias(entry.target)
