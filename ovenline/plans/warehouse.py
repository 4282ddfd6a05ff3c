"""The warehouse: staging and report tables in a catalog, over versioned folders on shared storage.

Every table is written to a new folder and only then switched in the catalog,
so readers never see a half-written table and a rerun replaces instead of
appending.  Staging tables are partitioned by ``load`` (the run that loaded
the rows, or a later batch).  Each report version folder records, in a
hidden ``_loads`` file, the loads it reflects and the staging table versions
it was computed from.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from urllib.parse import quote, unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ovenline.sources import catalog

STAGING_DATABASE = "pizza_staging"
REPORT_DATABASE = "pizza_reports"
# Formats that keep column types exactly (text staging lives in ovenline.plans.staging).
COLUMNAR_FORMATS = ("parquet", "orc")
# Partition column of the staging tables: the run or batch that loaded the rows.
LOAD = "load"
# Column of the staged delivery records that orders them by arrival; hidden from readers.
ARRIVAL = "arrival"
# Longest list of files, some 100 bytes each, that is sent to every executor.
MAX_BROADCAST_FILES = 100_000
FINISHED = "finished"
_LOAD_ID = re.compile(r"^[A-Za-z0-9_.:-]+$")

def hadoop_path(spark: SparkSession, location: str):
    """The Hadoop path of a location and its file system, as Spark resolves them."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _is_complete(spark: SparkSession, location: str) -> bool:
    """True when a folder was fully written (the job commit leaves a ``_SUCCESS`` marker)."""
    path, fs = hadoop_path(spark, location)
    return bool(fs.exists(path.suffix("/_SUCCESS")))


def _write_text(spark: SparkSession, location: str, content: str) -> None:
    path, fs = hadoop_path(spark, location)
    stream = fs.create(path, True)
    try:
        stream.write(bytearray(content.encode("utf-8")))
    finally:
        stream.close()


def _read_text(spark: SparkSession, location: str) -> str | None:
    path, fs = hadoop_path(spark, location)
    if not fs.exists(path):
        return None
    stream = fs.open(path)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def check_load_id(load_id: str) -> str:
    """Return ``load_id`` if it is safe as a partition value, else raise."""
    if not _LOAD_ID.match(load_id):
        raise ValueError(f"load ids may hold letters, digits and _.:- only: {load_id!r}")
    return load_id


def _table_location(spark: SparkSession, database: str, name: str) -> str | None:
    if not spark.catalog.tableExists(f"{database}.{name}"):
        return None
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {catalog.qualified(database, name)}").collect():
        if row[0] == "Location":
            return (row[1] or "").strip()
    return None


def with_arrival(df: DataFrame) -> DataFrame:
    """Add ``arrival``: when the rows are staged, the place of their file by name, and their place in it.

    The numbered files are broadcast, so the rows stay where they are read; only a list of more than
    ``MAX_BROADCAST_FILES`` is joined by a shuffle.  Rows that do not come from files keep the order of
    their partitions.
    """
    now = F.lit(time.time_ns() // 1_000_000).alias("at")
    try:
        placed = df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    except AnalysisException:
        return df.withColumn(ARRIVAL, F.struct(now, F.lit(0).alias("file"), F.monotonically_increasing_id().alias("row")))
    number = F.row_number().over(Window.orderBy("_file")).alias("_number")  # one row per file
    files = placed.select("_file").distinct().select("_file", number)
    files = F.broadcast(files) if len(df.inputFiles()) <= MAX_BROADCAST_FILES else files.hint("merge")
    arrival = F.struct(now, F.col("_number").alias("file"), F.col("_row").alias("row"))
    return placed.join(files, "_file").select(*df.columns, arrival.alias(ARRIVAL))


def run_concurrently(spark: SparkSession, steps: Sequence[Callable[[], None]], parallelism: int, group: str) -> None:
    """Run independent steps on a few driver threads; the first error cancels the rest and is raised.

    Each step submits ordinary Spark jobs, so steps share the cluster; a small
    table's job or a catalog operation no longer leaves the cluster idle.  All
    jobs of the steps run in one job group, which is cancelled on the first
    failure.
    """
    sc = spark.sparkContext

    def run(step: Callable[[], None]) -> None:
        sc.setJobGroup(group, "ovenline refresh", interruptOnCancel=True)
        step()

    if not steps:
        return
    if parallelism <= 1:
        in_turn = steps
        steps = [lambda: [step() for step in in_turn]]
    # Steps always run on threads of their own, so the caller's thread keeps its job group.
    with ThreadPoolExecutor(max_workers=min(max(1, parallelism), len(steps))) as pool:
        futures = [pool.submit(run, step) for step in steps]
        done, pending = wait(futures, return_when=FIRST_EXCEPTION)
        failed = [f for f in done if f.exception() is not None]
        if failed:
            for f in pending:
                f.cancel()
            sc.cancelJobGroup(group)
            wait(pending)
            raise failed[0].exception()


class Warehouse:
    """Where a refresh publishes: two catalog databases and a root folder on shared storage."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        staging_database: str = STAGING_DATABASE,
        report_database: str = REPORT_DATABASE,
        fmt: str = "parquet",
    ):
        if fmt not in COLUMNAR_FORMATS:
            raise ValueError(f"warehouse tables are stored as one of {COLUMNAR_FORMATS}, not {fmt!r}")
        self.spark = spark
        self.root = root.rstrip("/")
        self.staging_database = staging_database
        self.report_database = report_database
        self.fmt = fmt

    def create_databases(self) -> None:
        """Create both databases up front, so concurrent steps never race to create them."""
        catalog.create_database(self.spark, self.staging_database)
        catalog.create_database(self.spark, self.report_database)

    def folder(self, layer: str, name: str, run_id: str) -> str:
        # One fresh folder per attempt; the run id prefix lets a resumed run recognise its own tables.
        return f"{self.root}/{layer}/{name}/{run_id}--{uuid.uuid4().hex[:8]}"

    def qualified_root(self) -> str:
        """The root folder as a fully qualified path, as the catalog records locations."""
        path, fs = hadoop_path(self.spark, self.root)
        return fs.makeQualified(path).toString().rstrip("/")

    def done_in_run(self, database: str, name: str, run_id: str) -> bool:
        """True when the table already holds a complete version written by run ``run_id`` here."""
        location = _table_location(self.spark, database, name)
        if not location:
            return False
        parent, leaf = location.rstrip("/").rsplit("/", 1)
        return (
            parent.startswith(self.qualified_root() + "/")
            and leaf.startswith(f"{run_id}--")
            and _is_complete(self.spark, location)
            and (database != self.staging_database or bool(self.staging_loads(name)))
        )

    def begin_run(self, run_id: str) -> str:
        """The version name of run ``run_id``: that of its last attempt if it was stopped, else a new one."""
        state = self._run_state(run_id)
        attempt = _read_text(self.spark, state)
        if not attempt or attempt == FINISHED:
            attempt = uuid.uuid4().hex[:8]
            _write_text(self.spark, state, attempt)
        return f"{run_id}--{attempt}"

    def finish_run(self, run_id: str) -> None:
        """Record that run ``run_id`` is complete, so that the same id starts afresh next time."""
        _write_text(self.spark, self._run_state(run_id), FINISHED)

    def _run_state(self, run_id: str) -> str:
        return f"{self.root}/runs/{quote(check_load_id(run_id), safe='')}"  # file names hold no colons

    def publish(
        self,
        database: str,
        layer: str,
        name: str,
        df: DataFrame,
        run_id: str,
        loads: list[str] | None = None,
        bases: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Write a new version of a table and switch the catalog to it.

        The version folder records (in a hidden ``_loads`` file) the staging
        loads the table reflects (default: the run id) and the staging table
        versions it was computed from (``bases``: table name to location).
        """
        location = self.folder(layer, name, run_id)
        df.write.format(self.fmt).mode("errorifexists").save(location)
        lines = [f"load:{load}" for load in (loads or [run_id])]
        lines += [f"base:{table}={where}" for table, where in sorted((bases or {}).items())]
        _write_text(self.spark, f"{location}/_loads", "\n".join(lines))
        return catalog.point_table_at(self.spark, database, name, location, df.schema, self.fmt)

    def _marker(self, database: str, name: str) -> list[str]:
        location = _table_location(self.spark, database, name)
        content = _read_text(self.spark, f"{location}/_loads") if location else None
        return [line for line in (content or "").splitlines() if line]

    def loads_of(self, database: str, name: str) -> list[str]:
        """The staging loads the current version of a published table reflects."""
        return [line[5:] for line in self._marker(database, name) if line.startswith("load:")]

    def bases_of(self, database: str, name: str) -> dict[str, str]:
        """The staging table versions (locations) the current version of a table was computed from."""
        pairs = [line[5:].split("=", 1) for line in self._marker(database, name) if line.startswith("base:")]
        return {table: where for table, where in pairs}

    def reflects(self, name: str, loads: Sequence[str], bases: Mapping[str, str]) -> bool:
        """True when a report was computed from exactly these loads of these staging table versions."""
        return set(self.loads_of(self.report_database, name)) == set(loads) and self.bases_of(self.report_database, name) == bases

    def fact_bases(self) -> dict[str, str]:
        """Current locations of the line and delivery staging tables.

        Adding a load keeps a staging table's location; replacing the table
        (a full refresh or an upsert) changes it.
        """
        return {
            name: _table_location(self.spark, self.staging_database, name) or ""
            for name in ("customer_orders", "runner_orders")
        }

    def publish_staging(self, name: str, df: DataFrame, run_id: str, load_id: str) -> DataFrame:
        """Replace a staging table by a new one holding ``df`` as its only load.

        The new table is complete, partitions included, before it takes over the name.  A stop in
        between leaves the old table, or none, which a resumed run builds again.
        """
        location = self.folder("staging", name, run_id)
        if name == "runner_orders" and ARRIVAL not in df.columns:
            df = with_arrival(df)
        loaded = df.withColumn(LOAD, F.lit(check_load_id(load_id)))
        loaded.write.format(self.fmt).partitionBy(LOAD).mode("errorifexists").save(location)
        table = catalog.qualified(self.staging_database, name)
        catalog.create_database(self.spark, self.staging_database)
        columns = ", ".join(f"{catalog.quote_ident(f.name)} {f.dataType.simpleString()}" for f in loaded.schema.fields)
        coming = catalog.qualified(self.staging_database, f"{name}__coming")
        self.spark.sql(f"DROP TABLE IF EXISTS {coming}")
        self.spark.sql(
            f"CREATE TABLE {coming} ({columns}) USING {self.fmt} PARTITIONED BY ({LOAD}) LOCATION '{location}'"
        )
        self.spark.sql(f"ALTER TABLE {coming} RECOVER PARTITIONS")
        self.spark.sql(f"DROP TABLE IF EXISTS {table}")
        self.spark.sql(f"ALTER TABLE {coming} RENAME TO {table}")
        return self.table(self.staging_database, name)

    def staging_loads(self, name: str) -> list[str]:
        """The loads (partitions) of a staging table."""
        rows = self.spark.sql(f"SHOW PARTITIONS {catalog.qualified(self.staging_database, name)}").collect()
        return [unquote(r[0].split("=", 1)[1]) for r in rows]  # the catalog escapes colons

    def add_staging_load(self, name: str, df: DataFrame, load_id: str) -> None:
        """Add ``df`` to a staging table as load ``load_id``; a load already present is left as it is."""
        check_load_id(load_id)
        if load_id in self.staging_loads(name):
            return
        if name == "runner_orders":
            df = with_arrival(df)
        location = f"{self.root}/loads/{name}/{load_id}--{uuid.uuid4().hex[:8]}"
        df.write.format(self.fmt).mode("errorifexists").save(location)
        self.spark.sql(
            f"ALTER TABLE {catalog.qualified(self.staging_database, name)} "
            f"ADD IF NOT EXISTS PARTITION ({LOAD}='{load_id}') LOCATION '{location}'"
        )

    def fact_loads(self) -> list[str]:
        """The loads present in the line or delivery staging tables."""
        return sorted(set(self.staging_loads("customer_orders")) | set(self.staging_loads("runner_orders")))

    def staged(self, name: str, loads: Sequence[str] | None = None) -> DataFrame:
        """A staging table with its raw columns only, restricted to ``loads`` when given.

        Restricting to a listed set of loads pins a computation to the rows it
        records as reflected, even if another load is added meanwhile.
        """
        table = self.table(self.staging_database, name)
        if loads is not None:
            table = table.where(F.col(LOAD).isin(*loads))
        return table.drop(LOAD, ARRIVAL)

    def table(self, database: str, name: str) -> DataFrame:
        """A published table as read through the catalog."""
        return self.spark.table(catalog.qualified(database, name))

    def row_counts(self, names: Mapping[str, str]) -> DataFrame:
        """``table_name``, ``row_count`` of each published table, read back through the catalog."""
        counted = [
            self.table(database, name).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count"
            )
            for name, database in names.items()
        ]
        result = counted[0]
        for df in counted[1:]:
            result = result.unionByName(df)
        return result


def default_warehouse(spark: SparkSession) -> Warehouse:
    """A warehouse under the session's ``spark.sql.warehouse.dir``."""
    return Warehouse(spark, f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/pizza_warehouse")
