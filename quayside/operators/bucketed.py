"""Keyed tables stored in buckets, to which a merge adds only the rows that it changes.

Rows are dealt to buckets by their key, in Spark's own bucketed layout, so a
merge compares new rows with stored ones where these lie: only the new rows
are shuffled. A merge writes its changes to a partition of its own and then
adds one small file to the manifest, which lists the finished merges. That file
appears whole or not at all, so a merge that stops part-way changes nothing,
and readers always see the table as one merge left it.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.workspace import session_settings

MANIFEST_SCHEMA = "version long, bucket int, folder string"


@dataclass(frozen=True)
class BucketedTable:
    """One row per key under the folder ``root``, which all executors share.

    ``buckets`` is fixed for the life of the table. Choose it so that a bucket
    is about the size of a task, as each is merged by one. One writer at a time.
    Replaced rows stay in the files, so the table grows with the changes made to it.
    """

    spark: SparkSession
    root: str
    schema: StructType
    keys: tuple[str, ...]
    buckets: int = 64

    @property
    def name(self) -> str:
        """The catalog's name for the files under ``root``."""
        return f"default.bucketed_{hashlib.sha256(self.root.encode()).hexdigest()[:24]}"

    def create(self) -> BucketedTable:
        """Make the empty table; one that exists stays as it is."""
        self.spark.createDataFrame([], MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/manifest")
        key, row = StructType([self.schema[k] for k in self.keys]).simpleString(), self.schema.simpleString()
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} (key {key}, old {row}, new {row}, version bigint, folder string) "
            f"USING parquet PARTITIONED BY (folder) CLUSTERED BY (key) INTO {self.buckets} BUCKETS LOCATION '{self.root}/rows'"
        )
        if self.folders():
            self.spark.sql(f"MSCK REPAIR TABLE {self.name}")  # another session may have filled it
        return self

    def _merges(self) -> DataFrame:
        return self.spark.read.schema(MANIFEST_SCHEMA).parquet(f"{self.root}/manifest")

    def folders(self) -> dict[int, tuple[int, str]]:
        """The version and folder of the last merge that changed each filled bucket."""
        current = self._merges().groupBy("bucket").agg(F.max(F.struct("version", "folder")).alias("now"))
        return {r["bucket"]: tuple(r["now"]) for r in current.collect()}

    def _versions(self) -> tuple[DataFrame, int]:
        """Every version of every row that finished merges wrote, and the number of the last merge."""
        merges = self._merges().select("version", "folder").distinct().collect()
        rows = self.spark.table(self.name).filter(F.col("folder").isin([r["folder"] for r in merges]))
        return rows.select("key", "new", "version"), max((r["version"] for r in merges), default=0)

    def read(self) -> DataFrame:
        """The table's current rows."""
        return self._versions()[0].groupBy("key").agg(F.max_by("new", "version").alias("new")).select("new.*")

    def merge(self, updates: DataFrame, order: Sequence[str]) -> DataFrame:
        """Let each key keep the greatest of its stored and its given rows by the columns ``order`` (nulls lowest).

        ``updates`` has at least the table's columns. Of a key's rows that tie
        in ``order`` the one with the greatest other values counts. Returns
        what changed, one row per key: ``old`` (null for a new key) and
        ``new``. Merging the same rows again changes nothing.
        """
        typed = [F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields]
        names = self.schema.fieldNames()
        ranked = [*order, *[c for c in names if c not in order and c not in self.keys]]
        # Structs of keys are equal where both hold a null, unlike the keys themselves.
        given = updates.select(*typed).groupBy(F.struct(*self.keys).alias("key")).agg(F.max(F.struct(*ranked)).alias("row"))
        given = given.select("key", F.struct(*[F.col(f"key.{c}" if c in self.keys else f"row.{c}").alias(c) for c in names]).alias("new"))
        stored, version = self._versions()
        stored = stored.select("key", F.col("new").alias("old"), "version")
        # The given rows are the fewer: they are held in memory while the stored ones pass.
        met = given.hint("shuffle_hash").join(stored, "key", "left")
        latest = met.groupBy("key").agg(F.max_by("old", "version").alias("old"), F.first("new").alias("new"))
        greater = F.struct(*[f"new.{c}" for c in order]) > F.struct(*[f"old.{c}" for c in order])
        folder = uuid.uuid4().hex
        changed = latest.filter(F.col("old").isNull() | greater)
        # With a task for each bucket, the given rows are shuffled once: to find the greatest of a key, and to meet the stored ones.
        with session_settings(updates.sparkSession, {"spark.sql.shuffle.partitions": str(self.buckets)}):
            changed.select("key", "old", "new", F.lit(version + 1).cast("long"), F.lit(folder)).write.insertInto(self.name)

        changes = self.spark.table(self.name).filter(F.col("folder") == folder)
        bucket = F.pmod(F.hash("key"), F.lit(self.buckets)).alias("bucket")
        changes.select("version", bucket, "folder").distinct().coalesce(1).write.mode("append").parquet(f"{self.root}/manifest")
        return changes.select("old", "new")
