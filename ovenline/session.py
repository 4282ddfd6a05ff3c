"""Session-derived locations for intermediate data.

Jobs that cut lineage write intermediate tables to shared storage: the folder
the cluster names in ``spark.checkpoint.dir``.  When that setting is absent the
session's warehouse folder is used instead.  Both must be folders that every
machine of the cluster reaches; a mounted one may well have a local path.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession


def shared_work_root(spark: SparkSession) -> str:
    """Root folder for intermediate tables, from the session's settings."""
    named = spark.conf.get("spark.checkpoint.dir", None)
    return (named or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def run_token() -> str:
    """Unique, time-ordered name for the folders of one run."""
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:12]}"


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder path under the shared work root; nothing is created yet."""
    return f"{shared_work_root(spark)}/ovenline-work/{purpose}/{run_token()}"
