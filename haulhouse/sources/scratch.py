"""Scratch space on shared storage, so that intermediate results survive executor loss."""

import tempfile
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from haulhouse.sources.files import StoragePath


def new_folder(spark: SparkSession, prefix: str) -> str:
    """An unused path in the shared folder that ``spark.checkpoint.dir`` names."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid4().hex}"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="haulhouse-"))
    return sc.getCheckpointDir()


class ScratchSpace(StoragePath):
    """A temporary directory for one job's intermediate tables.

    When used as a context manager, the directory is deleted on exit, so write every output that
    depends on the intermediate tables before leaving the block.
    """

    def __init__(self, spark: SparkSession):
        super().__init__(spark, new_folder(spark, "scratch"))

    def keep(self, rows: DataFrame, **options: str) -> DataFrame:
        """Materialize the rows as Parquet and read them back, truncating lineage and providing size statistics."""
        path = f"{self.path}/{uuid4().hex}"
        # Dictionary encoding takes a third of the write time, which isn't worth it for files read only once or twice.
        rows.write.option("parquet.enable.dictionary", False).options(
            **options
        ).parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._file_system.delete(self._path, True)
