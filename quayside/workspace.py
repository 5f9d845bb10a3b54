"""Shared scratch locations for jobs that write intermediate tables.

Jobs that must write (staging tables, checkpoints of streaming queries,
published copies) put their files under the folder the cluster names in
``spark.checkpoint.dir``. That folder is shared by all executors, so a lost
executor never takes written data with it. Each run takes a fresh subfolder,
so concurrent runs never collide and no run deletes another's files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    Raises when the cluster names none: writing to a machine-local folder
    would lose data when an executor goes away.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        found = spark.sparkContext.getCheckpointDir()
        root = found if found else None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write scratch tables need a shared folder"
        )
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder for one run of a job, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/quayside/{label}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back.

    Cuts lineage: later steps start from files that outlive any executor, and
    a result that several steps read is computed once.
    """
    folder = new_run_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def session_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Settings for the jobs and streams started within; the session's own come back after."""
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def run_token() -> str:
    """A short unique token for naming namespaces and databases of one run."""
    return uuid.uuid4().hex[:10]
