"""Row-level data quality rules.

Rules are enforced, counted and reported using expressions over the same scan, so no rows are
shuffled. Rules evaluate raw values: a null or unparseable value never violates a range rule.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from enum import StrEnum
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from haulhouse.functions.numbers import is_negative, is_not_positive, parse_double
from haulhouse.functions.text import quoted
from haulhouse.functions.times import read_date
from haulhouse.operators.summaries import summarize


class RuleAction(StrEnum):
    """The action to take when a row violates a rule."""

    DROP = "drop"
    NULLIFY = "nullify"
    FLAG = "flag"


@dataclass(frozen=True)
class QualityRule:
    """A check on one column. A row that violates a ``final`` rule isn't counted against later rules."""

    column: str
    name: str
    action: RuleAction
    offends: Callable[[Column], Column]
    final: bool = False

    @cached_property
    def cell(self) -> Column:
        """The column being checked."""
        return F.col(quoted(self.column))

    @cached_property
    def broken(self) -> Column:
        """Whether the row violates the rule; never null, so it is safe to negate."""
        return coalesce(self.offends(self.cell), lit(False))

    @property
    def labels(self) -> dict[str, str]:
        """The labels that identify the rule in reports."""
        return {
            "column_name": self.column,
            "rule": self.name,
            "action": self.action.value,
        }


def required(column: str) -> QualityRule:
    """Create a rule that drops rows where the column is null. Blank strings are not treated as null."""
    return QualityRule(column, "missing", RuleAction.DROP, isnull, final=True)


def require_non_negative(column: str, action: RuleAction) -> QualityRule:
    """Create a rule that applies ``action`` to negative values."""
    return QualityRule(column, "negative", action, is_negative)


def require_positive(column: str, action: RuleAction) -> QualityRule:
    """Create a rule that applies ``action`` to zero or negative values."""
    return QualityRule(column, "non_positive", action, is_not_positive)


def require_in_range(
    column: str, low: float, high: float, action: RuleAction
) -> QualityRule:
    """Create a rule that applies ``action`` to values outside an inclusive range."""
    return QualityRule(
        column,
        "out_of_range",
        action,
        lambda col: ~parse_double(col).between(low, high),
    )


def require_min_year(column: str, year: int, action: RuleAction) -> QualityRule:
    """Create a rule that applies ``action`` to dates before January 1 of ``year``."""
    return QualityRule(
        column,
        f"before_{year}",
        action,
        lambda col: read_date(col) < lit(date(year, 1, 1)),
    )


def passes_drop_rules(rules: Sequence[QualityRule]) -> Column:
    """Return a predicate that is true for rows that violate no drop rule."""
    return ~reduce(
        or_,
        (rule.broken for rule in rules if rule.action is RuleAction.DROP),
        lit(False),
    )


def apply_rules(df: DataFrame, rules: Sequence[QualityRule]) -> DataFrame:
    """Drop rows and nullify values according to the rules."""
    nullified_columns = {
        rule.column: when(~rule.broken, rule.cell)
        for rule in rules
        if rule.action is RuleAction.NULLIFY
    }
    valid_df = df.where(passes_drop_rules(rules))
    return valid_df.withColumns(nullified_columns) if nullified_columns else valid_df


def build_violation_aggregates(rules: Sequence[QualityRule]) -> list[Column]:
    """Build one aggregate expression per rule that counts the rows violating it."""
    aggregates = []
    passes_final_rules = lit(True)
    for rule in rules:
        is_violated = rule.broken
        aggregates.append(count_if(passes_final_rules & is_violated))
        if rule.final:
            passes_final_rules &= ~is_violated
    return aggregates


def count_violations(df: DataFrame, rules: Sequence[QualityRule]) -> DataFrame:
    """Return one row per rule with its ``violations`` count, including rules with no violations."""
    aggregates = build_violation_aggregates(rules)
    return summarize(
        df,
        [rule.labels | {"violations": count} for rule, count in zip(rules, aggregates)],
    )


def get_dropped_rows(df: DataFrame, rules: Sequence[QualityRule]) -> DataFrame:
    """Return the dropped rows with the ``column_name``, ``rule`` and ``bad_value`` of the first violated drop rule."""
    violations = [
        _violation_struct(rule) for rule in rules if rule.action is RuleAction.DROP
    ]
    annotated_df = df.withColumn(
        "_reason", coalesce(*violations, _null_violation_struct())
    )
    return (
        annotated_df.where("_reason IS NOT NULL")
        .select("*", "_reason.*")
        .drop("_reason", "action")
    )


def get_flagged_rows(df: DataFrame, rules: Sequence[QualityRule]) -> DataFrame:
    """Return each retained row once per violation, with ``column_name``, ``rule``, ``action`` and ``bad_value``."""
    violations = [
        _violation_struct(rule) for rule in rules if rule.action is not RuleAction.DROP
    ]
    annotated_df = df.where(passes_drop_rules(rules)).select(
        "*", inline(array(*violations or [_null_violation_struct()]))
    )
    return annotated_df.where("rule IS NOT NULL")


def _violation_struct(rule: QualityRule) -> Column:
    label_columns = [lit(value).alias(name) for name, value in rule.labels.items()]
    return when(
        rule.broken, struct(*label_columns, rule.cell.cast("string").alias("bad_value"))
    )


def _null_violation_struct() -> Column:
    return lit(None).cast(
        "struct<column_name string, rule string, action string, bad_value string>"
    )
