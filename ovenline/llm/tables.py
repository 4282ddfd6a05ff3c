"""The corpus tables and the intermediate tables that the jobs of this package write.

``documents`` has ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``; ``labels`` has ``doc_id``
and 0/1 labels.  Jobs that cut lineage write Parquet tables below the session's shared work folder,
where they survive the loss of any executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ovenline.session import new_work_dir
from ovenline.sources.tables import table_path

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
WHITE_SPACE = "\t\n\v\f\r"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A corpus table, ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def single_spaced(text: Column, others: str = WHITE_SPACE) -> Column:
    """The text with each run of spaces and ``others`` replaced by one space; null counts as empty.

    Plain replacements do most of the work: a regular expression is several times slower, so only texts
    with two spaces in a row meet one.
    """
    spaced = F.coalesce(text, F.lit(""))
    for character in others:
        spaced = F.replace(spaced, F.lit(character), F.lit(" "))
    return F.when(F.contains(spaced, F.lit("  ")), F.regexp_replace(spaced, " {2,}", " ")).otherwise(spaced)


def word_count(text: Column) -> Column:
    """Number of words (runs of anything but white space) in a text; 0 for null."""
    words = F.trim(single_spaced(text))
    spaces = F.octet_length(words) - F.octet_length(F.replace(words, F.lit(" "), F.lit("")))
    return F.when(words == "", F.lit(0)).otherwise(spaces + 1).cast("long")


def join_few(rows: DataFrame, few: DataFrame, key: str, slots: int = 1 << 20) -> DataFrame:
    """Left join of a saved table with a table that holds few of its keys, once each.

    Only rows whose key may be in ``few`` are shuffled.  They are told by the key's slot number; the
    broadcast table has at most ``slots`` rows whatever the size of ``few``.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(slots)).alias("_slot")
    marks = few.select(slot).distinct().withColumn("_may", F.lit(True))
    told = rows.select("*", slot).join(F.broadcast(marks), "_slot", "left").drop("_slot")
    met = told.where("_may").drop("_may").join(few, key, "left")
    return met.unionByName(told.where("_may IS NULL").drop("_may"), allowMissingColumns=True)


def keep_likely(rows: DataFrame, few: DataFrame, key: str, slots: int = 1 << 20) -> DataFrame:
    """The rows whose key occurs in a saved table, and some others that share its slot number, without a shuffle."""
    slot = F.pmod(F.xxhash64(key), F.lit(slots)).alias("_slot")
    return rows.select("*", slot).join(F.broadcast(few.select(slot).distinct()), "_slot", "left_semi").drop("_slot")


class WorkTables:
    """Intermediate tables of one run, in a new folder below the shared work folder.

    A table that a returned DataFrame still reads has to stay; loops remove the ones they replaced.
    """

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self.spark = spark
        self.folder = new_work_dir(spark, purpose)
        self.made: list[str] = []

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as a table and return the table, free of the lineage of ``df``."""
        path, conf = f"{self.folder}/{name}", self.spark.conf
        before = conf.get(SHUFFLE_CLEANUP)
        conf.set(SHUFFLE_CLEANUP, "true")  # the written table replaces the shuffle files of its query
        try:
            df.write.parquet(path)
        finally:
            conf.set(SHUFFLE_CLEANUP, before)
        self.made.append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def remove(self, name: str) -> None:
        """Delete a table that this run saved and nothing reads any more."""
        path = f"{self.folder}/{name}"
        self.made.remove(path)
        hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(hadoop_path, True)


def numbered(rows: DataFrame, group: str, order: list[str], tables: WorkTables, name: str) -> DataFrame:
    """Add ``place`` (from 0, by ``order``) and ``total`` (the group's rows) to the rows of each ``group``.

    The rows are cut into sorted ranges that may split a group, and each range continues the count of
    those before it, so no task holds a large group.  ``rows`` is read twice and should be a saved table;
    ``group`` must not be null.
    """
    ranges = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    saved = tables.save(ranges.select("*", F.spark_partition_id().alias("_range"), F.monotonically_increasing_id().alias("_row")), name)
    parts = saved.groupBy(group, "_range").agg(F.min("_row").alias("start"), F.count("*").alias("n"))
    whole = Window.partitionBy(group)
    before = F.sum("n").over(whole.orderBy("_range")) - F.col("n")
    shifts = parts.select(group, "_range", (before - F.col("start")).alias("_shift"), F.sum("n").over(whole).alias("total"))
    return saved.join(shifts, [group, "_range"]).withColumn("place", F.col("_row") + F.col("_shift")).drop("_range", "_row", "_shift")
