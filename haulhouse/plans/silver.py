"""Silver layer: cleaned and typed feeds, retaining every row that passes the drop rules and its ``load_date``."""

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession

from haulhouse.model.feeds import FEEDS, Feed
from haulhouse.operators.latest import get_latest_records
from haulhouse.operators.rules import build_violation_aggregates
from haulhouse.plans.quality import (
    RULE_REPORT_SCHEMA,
    count_duplicate_keys,
    count_feed_mismatches,
)
from haulhouse.session import configure_session, run_concurrently
from haulhouse.sources.files import StoragePath
from haulhouse.sources.tables import (
    LOAD_DATE,
    Layer,
    observe_row_count,
    read_with_load_date,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableWriteResult:
    """Row counts and rule violations collected while writing one Silver table."""

    table: str
    bronze_count: int
    silver_count: int
    timestamp: datetime
    violations: list[dict]


def get_reconciliation_status(bronze_count: int, silver_count: int) -> str:
    """Return ``PASS`` if the Bronze and Silver row counts match. A ``FAIL`` is reported but does not stop the job."""
    return "PASS" if bronze_count == silver_count else "FAIL"


def build_silver_views(bronze: Layer) -> Layer:
    """Return the Silver layer as views that clean Bronze on the fly."""
    return bronze.map(lambda name, df: FEEDS[name].clean(df))


def read_silver(spark: SparkSession, silver_dir: str) -> Layer:
    """Read the Silver tables from a directory."""
    return Layer(
        configure_session(spark),
        lambda name: read_with_load_date(
            spark, f"{silver_dir}/{name}", FEEDS[name].columns
        ),
    )


def get_current_records(silver: Layer, table_name: str, *columns: str) -> DataFrame:
    """Return the latest record per key of a Silver table, selecting the key and ``columns`` (default: all)."""
    key, *value_columns = FEEDS[table_name].columns
    selected_columns = columns or value_columns
    history_df = silver[table_name].selectExpr(
        *FEEDS[table_name].deciding(*selected_columns), LOAD_DATE
    )
    return get_latest_records(history_df, key).selectExpr(key, *selected_columns)


def write_silver_table(feed: Feed, bronze: Layer, silver_dir: str) -> TableWriteResult:
    """Overwrite one Silver table, collecting both row counts and all row-level rule violations in the same scan."""
    violation_aggs = [
        agg.alias(f"rule_{index}")
        for index, agg in enumerate(build_violation_aggregates(feed.rules))
    ]
    bronze_df, bronze_observation = observe_row_count(
        bronze[feed.name], *violation_aggs
    )
    silver_df, silver_observation = observe_row_count(feed.clean(bronze_df))
    silver_df.write.mode("overwrite").parquet(f"{silver_dir}/{feed.name}")
    bronze_metrics = bronze_observation.get
    violations = [
        {
            "table_name": feed.name,
            **rule.labels,
            "violations": bronze_metrics[f"rule_{index}"],
        }
        for index, rule in enumerate(feed.rules)
    ]
    return TableWriteResult(
        feed.name,
        bronze_metrics["rows"],
        silver_observation.get["rows"],
        datetime.now(UTC),
        violations,
    )


def write_silver(
    bronze: Layer, silver_dir: str, tables: Collection[str] = FEEDS
) -> Layer:
    """Overwrite Silver tables concurrently, without writing logs or running cross-row checks."""
    run_concurrently(
        bronze.spark,
        [
            partial(write_silver_table, FEEDS[name], bronze, silver_dir)
            for name in tables
        ],
    )
    return read_silver(bronze.spark, silver_dir)


def refresh_silver(
    bronze: Layer, silver_dir: str, log_dir: str, tables: Collection[str] = FEEDS
) -> Layer:
    """Overwrite Silver tables and their logs: the rule report, the reconciliation and its totals.

    A table is validated against its stored parent table if the parent is also refreshed, and otherwise
    against the parent's cleaned Bronze rows.
    """
    spark = bronze.spark
    feeds = [FEEDS[name] for name in tables]
    stored_silver = read_silver(spark, silver_dir)
    silver_views = build_silver_views(bronze)
    parent_tables = Layer(
        spark,
        lambda name: stored_silver[name] if name in tables else silver_views[name],
    )
    # Open all inputs first so that a missing feed fails the job before anything is overwritten.
    run_concurrently(spark, [partial(bronze.__getitem__, name) for name in tables])

    def build_mismatch_checks(feed: Feed) -> list[Callable[[], Row]]:
        return [
            count_df.first
            for count_df in count_feed_mismatches(feed, bronze, parent_tables)
        ]

    dependent_feeds = [
        feed
        for feed in feeds
        if any(parent in tables for parent in feed.parents.values())
    ]
    write_tasks = [
        partial(write_silver_table, feed, bronze, silver_dir) for feed in feeds
    ]
    check_tasks = [
        count_df.first
        for feed in feeds
        for count_df in count_duplicate_keys(feed, bronze)
    ]
    check_tasks += [
        check
        for feed in feeds
        if feed not in dependent_feeds
        for check in build_mismatch_checks(feed)
    ]
    task_results = run_concurrently(spark, write_tasks + check_tasks)
    write_results, check_results = (
        task_results[: len(write_tasks)],
        task_results[len(write_tasks) :],
    )
    check_results += run_concurrently(
        spark,
        [check for feed in dependent_feeds for check in build_mismatch_checks(feed)],
    )

    SilverLog(spark, log_dir).write(
        write_results, [row.asDict() for row in check_results]
    )
    return stored_silver


class SilverLog:
    """JSON logs of the latest Silver refresh, with one record per table or rule."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def write(
        self,
        results: Collection[TableWriteResult],
        cross_row_violations: Collection[dict],
    ) -> None:
        """Overwrite the violation, reconciliation and totals logs."""
        violations = [
            *(record for result in results for record in result.violations),
            *cross_row_violations,
        ]
        reconciliation = [
            {
                "table": result.table,
                "bronze_count": result.bronze_count,
                "silver_count": result.silver_count,
                "status": get_reconciliation_status(
                    result.bronze_count, result.silver_count
                ),
                "timestamp": result.timestamp,
            }
            for result in results
        ]
        passed_count = sum(record["status"] == "PASS" for record in reconciliation)
        totals = {
            "tables": len(reconciliation),
            "passed": passed_count,
            "failed": len(reconciliation) - passed_count,
        }
        for name, document in (
            ("violations", violations),
            ("reconciliation", reconciliation),
            ("totals", totals),
        ):
            StoragePath(self.spark, self._path(name)).write_json(document)

        for record in violations:
            if record["violations"]:
                log.info(
                    "%(table_name)s.%(column_name)s: %(violations)d %(rule)s (%(action)s)",
                    record,
                )
        log.info(
            "reconciled %(tables)d tables: %(passed)d passed, %(failed)d failed", totals
        )

    def violations(self) -> DataFrame:
        """Return the violation count per rule."""
        return self._read("violations", RULE_REPORT_SCHEMA)

    def reconciliation(self) -> DataFrame:
        """Return each table's Bronze and Silver row counts and whether they match."""
        schema = "table string, bronze_count bigint, silver_count bigint, status string, timestamp timestamp"
        reconciliation_df = self._read("reconciliation", schema)
        return reconciliation_df.withColumnsRenamed(
            {"table": "table_name", "timestamp": "logged_at"}
        )

    def totals(self) -> DataFrame:
        """Return a single row with the total, passed and failed table counts."""
        return self._read("totals", "tables bigint, passed bigint, failed bigint")

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.json(
            self._path(name), schema, multiLine=True, mode="FAILFAST"
        )

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.json"
