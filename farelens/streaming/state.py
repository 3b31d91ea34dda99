"""Tables that a streaming job replaces version by version.

``foreachBatch`` sinks are at-least-once: after a failure Spark replays the
last micro-batch.  A ``VersionedTable`` makes such a sink exactly-once in
effect: batch ``n`` writes version ``n`` (overwriting any partial attempt)
from the last version committed before it, then records ``n`` as committed.
Replaying batch ``n`` therefore rebuilds the same version from the same
inputs.  Versions live in the shared workspace, never in executor memory or
on the driver.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMIT_SCHEMA = T.StructType([T.StructField("committed", T.BooleanType())])


class VersionedTable:
    """A table at ``path`` whose committed versions are numbered by batch."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def _data(self, version: int) -> str:
        return f"{self.path}/data/version={version}"

    def _commit(self, version: int) -> str:
        return f"{self.path}/commits/version={version}"

    def latest(self, before: int | None = None) -> int | None:
        """The newest committed version (older than ``before`` if given)."""
        try:
            commits = self.spark.read.parquet(f"{self.path}/commits")
        except AnalysisException:
            return None
        if before is not None:
            commits = commits.filter(F.col("version") < before)
        row = commits.agg(F.max("version").alias("v")).first()
        return None if row is None or row["v"] is None else int(row["v"])

    def read(self, version: int | None = None) -> DataFrame:
        """Rows of ``version`` (default: the newest committed); empty when
        nothing is committed yet."""
        version = self.latest() if version is None else version
        if version is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self._data(version))

    def committed(self, version: int) -> bool:
        """Whether ``version`` has been committed (one folder lookup)."""
        try:
            self.spark.read.schema(_COMMIT_SCHEMA).parquet(self._commit(version)).schema
            return True
        except AnalysisException:
            return False

    def read_before(self, version: int) -> DataFrame:
        """Rows of the newest version committed before ``version``; empty
        when there is none.  A replayed batch thus always starts from the
        same rows.

        Micro-batch ids are consecutive, so the answer is normally
        ``version - 1``, found with one lookup; only when that is missing is
        the commit log scanned.
        """
        if version > 0 and self.committed(version - 1):
            return self.read(version - 1)
        previous = self.latest(before=version)
        if previous is None:
            return self.spark.createDataFrame([], self.schema)
        return self.read(previous)

    def write(self, df: DataFrame, version: int) -> None:
        """Write ``df`` as ``version`` and commit it."""
        df.select(*self.schema.names).write.mode("overwrite").parquet(self._data(version))
        marker = self.spark.createDataFrame([(True,)], _COMMIT_SCHEMA)
        marker.coalesce(1).write.mode("overwrite").parquet(self._commit(version))
