"""Where jobs keep durable intermediate data and the tables they build.

Everything goes under the cluster's shared folder, the session's checkpoint
directory (``spark.checkpoint.dir``), so that it survives the loss of any
executor.  Only a local session that names no such folder gets one made for
it; on a cluster that is an error.
"""

from __future__ import annotations

import logging
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


def shares_local_folders(master: str) -> bool:
    """Whether driver and executors of this master are one process, so that a local folder will do."""
    return master == "local" or master.startswith("local[")


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint directory, set to a fresh local one only if unset."""
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if folder:
        return folder
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and not shares_local_folders(sc.master):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all machines share: jobs keep their tables and "
                           "checkpoints under it")
    if not configured:
        configured = tempfile.mkdtemp(prefix="sessionmart-checkpoints-")
        log.warning("spark.checkpoint.dir is unset; using local folder %s", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def fresh_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


@dataclass(frozen=True)
class Workspace:
    """A catalog database whose tables live under ``root``."""

    database: str
    root: str

    def table(self, name: str) -> str:
        return f"{self.database}.{name}"

    def table_root(self, name: str) -> str:
        return f"{self.root}/{name}"


def open_workspace(spark: SparkSession, database: str, root: str) -> Workspace:
    """Create (if missing) database ``database`` with its tables under ``root``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{root}'")
    return Workspace(database, root)


def new_workspace(spark: SparkSession, prefix: str) -> Workspace:
    """A new, empty workspace under the shared folder, named ``prefix`` plus a unique suffix."""
    name = fresh_name(prefix)
    return open_workspace(spark, name, f"{shared_folder(spark)}/tables/{name}")
