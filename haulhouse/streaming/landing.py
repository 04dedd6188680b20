"""Streaming jobs that ingest rows into Bronze and clean them into Silver."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from haulhouse.model.feeds import Feed
from haulhouse.operators.rules import get_dropped_rows
from haulhouse.plans.bronze import Bronze
from haulhouse.plans.silver import get_reconciliation_status
from haulhouse.session import run_concurrently
from haulhouse.sources.ledger import CommitLog
from haulhouse.sources.tables import LOAD_DATE, observe_row_count
from haulhouse.streaming.base import MicroBatchTable, StreamJob


class BronzeStream(StreamJob):
    """Appends every record of a feed to Bronze, unchanged and exactly once. Feeds may share a Bronze directory."""

    def __init__(self, spark: SparkSession, job_dir: str, feed: Feed):
        super().__init__(spark, job_dir)
        self.feeds = (feed,)
        self.bronze = Bronze(spark, job_dir)
        self.checkpoint = f"{job_dir}/_checkpoints/{feed.name}"

    def read(self) -> DataFrame:
        self.bronze.expect(self.feeds[0].name)
        return self.bronze.records(self.feeds[0].name)

    def process(self, raw_df: DataFrame, load: int) -> None:
        self.bronze.append(self.feeds[0].name, raw_df, load)


class SilverStream(StreamJob):
    """Cleans a feed into Silver, quarantines rejected rows, and reconciles row counts for each micro-batch."""

    def __init__(self, spark: SparkSession, job_dir: str, feed: Feed):
        super().__init__(spark, job_dir)
        self.feeds = (feed,)
        quarantine_schema = dict.fromkeys(
            (*feed.raw_columns, "column_name", "rule", "bad_value"), "string"
        )
        self.silver = MicroBatchTable(
            spark, f"{job_dir}/{feed.name}", {**feed.columns, LOAD_DATE: "date"}
        )
        self.quarantine = MicroBatchTable(
            spark, f"{job_dir}/quarantine", {**quarantine_schema, LOAD_DATE: "date"}
        )
        self.reconciliation = CommitLog(spark, f"{job_dir}/reconciliation")

    def read(self) -> DataFrame:
        return self.silver.read()

    def process(self, raw_df: DataFrame, load: int) -> None:
        if self.reconciliation.last_number() >= load:
            return
        (feed,) = self.feeds
        observed_df, observation = observe_row_count(raw_df)
        silver_count, quarantined_count = run_concurrently(
            self.spark,
            [
                partial(self.silver.append, feed.clean(observed_df), load),
                partial(
                    self.quarantine.append, get_dropped_rows(raw_df, feed.rules), load
                ),
            ],
        )
        counts = {"bronze_count": observation.get["rows"], "silver_count": silver_count}
        record = {
            "increment": load,
            **counts,
            "quarantined": quarantined_count,
            "status": get_reconciliation_status(**counts),
        }
        self.reconciliation.append(record, load)
