"""A persistent mapping from natural keys to consecutive surrogate keys, for consumers that require gapless keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from haulhouse.operators.ordered import add_row_numbers
from haulhouse.sources.scratch import ScratchSpace
from haulhouse.sources.versioned import VersionedTable


class SurrogateKeyMap:
    """Maps ``bigint`` ids to consecutive surrogate keys starting at 1, recording the run that assigned each key."""

    def __init__(
        self, spark: SparkSession, path: str, natural_key: str, surrogate_key: str
    ):
        self.natural_key = natural_key
        columns = {natural_key: "bigint", surrogate_key: "bigint", "run_number": "int"}
        self.table = VersionedTable(
            spark, path, columns, [surrogate_key], surrogate_key
        )

    def extend(self, df: DataFrame, run_number: int) -> None:
        """Assign keys to new ids in ascending order, continuing from the maximum key. Skip completed runs."""
        current_version = self.table.version()
        if current_version.load >= run_number:
            return
        ids = df.select(self.natural_key).dropna().distinct()
        new_ids = ids.join(
            self.table.read(current_version), self.natural_key, "left_anti"
        )
        with ScratchSpace(df.sparkSession) as scratch:
            new_mappings = add_row_numbers(
                new_ids,
                [self.natural_key],
                self.table.surrogate,
                scratch,
                current_version.last_key,
            )
            self.table.insert(
                new_mappings.withColumn("run_number", lit(run_number)), run_number
            )

    def read(self) -> DataFrame:
        """Return the full key mapping."""
        return self.table.read()
