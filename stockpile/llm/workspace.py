"""Intermediate tables of multi-step operators, kept in the session's shared checkpoint folder."""

from __future__ import annotations

from types import TracebackType

from pyspark.sql import DataFrame, SparkSession

from stockpile.storage import fresh_path

#: Whether Spark removes a query's shuffle files when the query ends, not at some later garbage collection.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    """Writes intermediate tables and removes them when the operator ends.

    A written table cuts the lineage: when an executor is lost, later steps
    reread the table instead of recomputing it, and every executor sees the
    same rows. Joins that read two written tables shuffle both sides, so
    adaptive execution can split a hot key. While the workspace is open,
    the shuffle files of each finished query are removed at once. The table
    returned to the caller is written with :meth:`result` and stays.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._paths: dict[int, str] = {}

    def keep(self, df: DataFrame, label: str) -> DataFrame:
        """``df`` written and read back; removed when the workspace closes."""
        table, path = self._write(df, label)
        self._paths[id(table)] = path
        return table

    def result(self, df: DataFrame, label: str) -> DataFrame:
        """``df`` written and read back; it outlives the workspace."""
        return self._write(df, label)[0]

    def result_in_buckets(self, df: DataFrame, label: str, column: str, buckets: int) -> DataFrame:
        """Like :meth:`result`, in files by hash of ``column``: a join or group on it need not shuffle the table."""
        path = fresh_path(self.spark, label)
        name = path.rsplit("/", 1)[1].replace("-", "_")
        files = df.write.format("parquet").option("compression", "zstd").option("path", path)
        files.bucketBy(buckets, column).saveAsTable(name)
        table = self.spark.table(name)
        self.spark.sql(f"DROP TABLE {name}")
        return table

    def drop(self, table: DataFrame) -> None:
        """Remove a table of :meth:`keep` that no later step reads."""
        self._remove(self._paths.pop(id(table)))

    def _write(self, df: DataFrame, label: str) -> tuple[DataFrame, str]:
        path = fresh_path(self.spark, label)
        df.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path), path

    def _remove(self, path: str) -> None:
        jvm_path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        jvm_path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(jvm_path, True)

    def __enter__(self) -> Workspace:
        self._free_shuffles = self.spark.conf.get(FREE_SHUFFLES, None)
        self.spark.conf.set(FREE_SHUFFLES, "true")
        return self

    def __exit__(
        self, kind: type[BaseException] | None, error: BaseException | None, trace: TracebackType | None
    ) -> None:
        if self._free_shuffles is None:
            self.spark.conf.unset(FREE_SHUFFLES)
        else:
            self.spark.conf.set(FREE_SHUFFLES, self._free_shuffles)
        for path in self._paths.values():
            self._remove(path)
        self._paths.clear()
