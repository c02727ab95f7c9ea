"""Session helpers: time zone, shared work folders and run-unique names.

Every job in this package interprets epoch seconds and calendar years in UTC, so the
session time zone is pinned to UTC before any typed column is built.

Jobs that write tables or streaming state need a folder every executor can reach. On a
cluster that is the folder named by ``spark.checkpoint.dir``; it is read from the
session and only set here when the session leaves it unset (local runs and tests).
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def utc_session(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC, the zone all rating times are read in."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _context(spark: SparkSession):
    """The SparkContext of a classic session, or None (Spark Connect has none)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide folder for checkpoints and job-owned tables.

    Reads ``spark.checkpoint.dir`` (or a checkpoint folder set on the SparkContext).
    When neither is set, falls back to a ``-reelhouse`` folder beside the session's
    warehouse directory and makes it the context's checkpoint folder, so later calls
    and DataFrame checkpoints agree. On a cluster that folder must not be a local one,
    where each machine would keep its own part of the files.
    """
    sc = _context(spark)
    configured = spark.conf.get(CHECKPOINT_DIR_CONF, None) or (sc.getCheckpointDir() if sc else None)
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "-reelhouse"
        if sc is not None:
            refuse_local_folder(sc.master, configured)
        if sc is not None:
            sc.setCheckpointDir(configured)
            configured = sc.getCheckpointDir()
    elif sc is not None and sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def refuse_local_folder(master: str, path: str) -> None:
    """Raise when several machines would each write to a local ``path`` of their own."""
    on_one_machine = master == "local" or master.startswith("local[")
    if not on_one_machine and (path.startswith(("file:", "/")) or "://" not in path):
        raise ValueError(f"{path} is local to each machine; set {CHECKPOINT_DIR_CONF} to shared storage")


def run_id() -> str:
    """A short unique id for one run of a job."""
    return uuid.uuid4().hex[:12]


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/{job}/{run_id()}"


def database_name(prefix: str = "reelhouse") -> str:
    """A run-unique catalog database name."""
    return f"{prefix}_{run_id()}"


def table_path(root: str, table: str) -> str:
    """Location of a warehouse table under a warehouse root folder."""
    return f"{root.rstrip('/')}/{table}"
