"""What earlier micro-batches brought, for jobs whose later rows still have to meet it.

The rows lie in a plain table on shared storage, so a query keeps no state of its own however long it runs.
Each row carries its batch and the attempt at it, and occurs once in that.  A batch that is run again after a stop
adds the same rows again: its own come from one attempt only, but later batches may meet them twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A batch of at most so many rows picks its orders out of the history; a larger one meets all of its range of ids.
FEW_ROWS = 100_000


class History:
    """Rows with the columns of ``schema`` (a DDL text) by batch, stored in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark, self.folder, self.schema = spark, folder, f"{schema}, batch bigint, attempt string"
        spark.createDataFrame([], self.schema).write.mode("append").parquet(folder)  # there is a table from the start

    def add(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Store distinct rows as those of a batch; return them and those of earlier batches on the same orders.

        ``now`` tells the batch's own rows.  Rows come grouped by order, so counting or joining them by order
        moves them no further.  Earlier rows on other orders may come along, and earlier rows may repeat.
        """
        attempt = uuid.uuid4().hex
        own = rows.withColumns({"batch": F.lit(batch_id).cast("bigint"), "attempt": F.lit(attempt)})
        own.write.mode("append").parquet(self.folder)
        stored = self.spark.read.schema(self.schema).parquet(self.folder)
        new = stored.where(F.col("attempt") == attempt).drop("attempt")
        n, low, high = new.agg(F.count("*"), F.min("order_id"), F.max("order_id")).first()
        old = stored.where((F.col("batch") < batch_id) & F.col("order_id").between(F.lit(low), F.lit(high))).drop("attempt")
        if n <= FEW_ROWS:
            old = old.join(F.broadcast(new.select("order_id").distinct()), "order_id", "left_semi").select(*new.columns)
        return new.union(old).repartition("order_id").withColumn("now", F.col("batch") == batch_id)
