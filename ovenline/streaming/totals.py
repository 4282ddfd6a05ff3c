"""Running totals kept in a versioned table, fed by ``foreachBatch``.

Each micro-batch adds its per-key sums to the previous totals and writes the
result as a new version folder named after the batch id.  Micro-batches that
are re-run after a stop carry the same id and the same rows, so a batch whose
version already exists (complete) is skipped: no row is lost or counted twice,
however the query was stopped.  A half-written version (no ``_SUCCESS``
marker) is ignored and written again next to it.

The totals table holds one row per key (hours, couriers, products, windows),
so each batch costs a shuffle of the batch plus a read of that small table.
A running instance removes the versions it wrote itself once two newer ones
exist; versions written by other runs are left alone.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_VERSION = re.compile(r"^v(\d{12})-[0-9a-f]{8}$")


class RunningTotals:
    """Per-key sums of the columns ``sums`` over every batch applied so far, stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], sums: Sequence[str], schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.sums = list(sums)
        self.schema = schema
        self._written: list[str] = []
        self.keep_versions = 2

    # -- storage --------------------------------------------------------------

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _complete_versions(self) -> dict[int, str]:
        """Batch id -> folder of each completely written version."""
        root, fs = self._fs()
        if not fs.exists(root):
            return {}
        versions: dict[int, str] = {}
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            match = _VERSION.match(name)
            if match and fs.exists(status.getPath().suffix("/_SUCCESS")):
                versions.setdefault(int(match.group(1)), status.getPath().toString())
        return versions

    def _read(self, folder: str | None) -> DataFrame:
        if folder is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(folder)

    def current(self) -> DataFrame:
        """The totals after the latest applied batch (empty before the first)."""
        versions = self._complete_versions()
        return self._read(versions[max(versions)] if versions else None)

    # -- updates --------------------------------------------------------------

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Add one micro-batch of contribution rows (keys and sum columns) to the totals."""
        versions = self._complete_versions()
        if batch_id in versions:
            return
        earlier = [b for b in versions if b < batch_id]
        previous = self._read(versions[max(earlier)] if earlier else None)
        delta = batch.groupBy(*self.keys).agg(*[F.sum(c).alias(c) for c in self.sums])
        merged = (
            previous.unionByName(delta)
            .groupBy(*self.keys)
            .agg(*[F.sum(c).cast("bigint").alias(c) for c in self.sums])
            .select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
        )
        folder = f"{self.root}/v{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        merged.write.mode("errorifexists").parquet(folder)
        self._written.append(folder)
        self._prune()

    def _prune(self) -> None:
        """Remove versions this instance wrote, beyond the newest ``keep_versions``."""
        _, fs = self._fs()
        jvm = self.spark.sparkContext._jvm
        while len(self._written) > self.keep_versions:
            fs.delete(jvm.org.apache.hadoop.fs.Path(self._written.pop(0)), True)
