"""A durable, append-only commit log of completed work."""

from uuid import uuid4

from pyspark.sql import SparkSession

from haulhouse.sources.files import StoragePath


class CommitLog:
    """Sequentially numbered JSON records in a directory. Appends are atomic and assume a single writer."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def last_number(self) -> int:
        """Return the latest sequence number, or 0 if the log is empty."""
        filename = StoragePath(self.spark, self.folder).last_match("[0-9]*.json")
        return int(filename.removesuffix(".json")) if filename else 0

    def path(self, sequence_number: int) -> str:
        """Return the path of the record with the given 1-based sequence number."""
        return f"{self.folder}/{sequence_number:08d}.json"

    def read(self, sequence_number: int) -> dict:
        """Read the record with the given sequence number."""
        return StoragePath(self.spark, self.path(sequence_number)).read_json()

    def last(self) -> dict:
        """Return the latest record, or an empty dict if the log is empty."""
        sequence_number = self.last_number()
        return self.read(sequence_number) if sequence_number else {}

    def append(self, record: dict, sequence_number: int | None = None) -> None:
        """Append a record. If ``sequence_number`` is given, fail if another job has already committed it."""
        temp_file = StoragePath(self.spark, f"{self.folder}/draft-{uuid4().hex}")
        temp_file.write_json(record)
        temp_file.move_to(self.path(sequence_number or self.last_number() + 1))
