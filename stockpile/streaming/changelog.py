"""A keyed change log: the durable sink for streaming aggregates in update mode.

Update mode emits, per micro-batch, only the keys whose aggregate changed.
Each batch is written to its own ``batch=<id>`` folder with overwrite, so
a batch replayed after a failure replaces its own output and nothing is
applied twice. The current value of every key is the row from the latest
batch that touched it, which :meth:`ChangeLog.latest` resolves with one
aggregate (partial on every task, so a key changed in every batch is still
combined on the map side).

Every ``compact_every`` batches the current values are written as a
snapshot (``_base/snapshot=<id>``); readers then start from the newest
snapshot and read only the batches after it, so reading cost stays
proportional to the live state plus recent changes, not to the stream's
whole history. Older folders are left in place for the storage's own
retention rules.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BASE_FOLDER = "_base"


class ChangeLog:
    """Per-batch folders of changed keys under ``path``, with periodic snapshots."""

    def __init__(
        self, path: str, keys: Sequence[str], compact_every: int | None = None, live: str | None = None
    ):
        """``live`` names a boolean column; snapshots leave out the keys where it is false."""
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.compact_every = compact_every
        self.live = live

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` callback: write this batch's changed rows (idempotent on replay)."""
        batch.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")
        if self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
            self.compact(batch.sparkSession, batch_id)

    def _base(self, spark: SparkSession, through: int | None) -> tuple[int | None, DataFrame | None]:
        """The newest snapshot, or the newest of those made by batch ``through``, and its batch."""
        try:
            snapshots = spark.read.parquet(f"{self.path}/{BASE_FOLDER}")
        except AnalysisException:
            return None, None
        if through is not None:
            snapshots = snapshots.where(F.col("snapshot") <= through)
        newest = snapshots.agg(F.max("snapshot")).first()[0]
        return newest, snapshots.where(F.col("snapshot") == newest).drop("snapshot")

    def _changes(self, spark: SparkSession, through: int | None = None) -> DataFrame:
        """Rows of the newest snapshot (as of its batch) and of every later batch."""
        log = spark.read.parquet(self.path)
        if through is not None:
            log = log.where(F.col("batch") <= through)
        base_id, base = self._base(spark, through)
        if base_id is None:
            return log
        later = log.where(F.col("batch") > base_id)
        return later.unionByName(base.withColumn("batch", F.lit(base_id).cast(later.schema["batch"].dataType)))

    def latest(
        self, spark: SparkSession, schema_of: DataFrame | None = None, through: int | None = None
    ) -> DataFrame:
        """Current value per key: the row of the highest batch id that touched the key.

        Returns an empty frame with ``schema_of``'s columns when nothing was
        written yet.
        """
        try:
            log = self._changes(spark, through)
        except AnalysisException:
            if schema_of is None:
                raise
            return spark.createDataFrame([], schema_of.schema)
        values = [c for c in log.columns if c not in self.keys and c != "batch"]
        newest = log.groupBy(*self.keys).agg(
            F.max_by(F.struct(*[F.col(c) for c in values]), F.col("batch")).alias("_v")
        )
        columns = [c for c in log.columns if c != "batch"]
        return newest.select(
            *[F.col(c) if c in self.keys else F.col(f"_v.{c}").alias(c) for c in columns]
        )

    def compact(self, spark: SparkSession, through: int) -> None:
        """Write the current values as of batch ``through`` as the newest snapshot."""
        current = self.latest(spark, through=through)
        if self.live:
            current = current.where(F.col(self.live))
        current.write.mode("overwrite").parquet(f"{self.path}/{BASE_FOLDER}/snapshot={through}")
