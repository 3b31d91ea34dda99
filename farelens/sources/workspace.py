"""Where jobs put their outputs and intermediate tables.

On a cluster the shared folder is the one named by ``spark.checkpoint.dir``
(the same place ``DataFrame.checkpoint`` writes to), so results survive the
loss of any executor.  A local session (``local[...]``) that names no such
folder gets a fresh private one for the rest of the session; on a cluster,
where executors would not see it, a job without an output path stops instead.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


class WorkspaceError(RuntimeError):
    """Raised when a cluster session names no shared folder."""


def runs_on_one_machine(master: str) -> bool:
    """Whether driver and executors are one process, as with ``local[4]``."""
    return master == "local" or master.startswith("local[")


def workspace_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up when it is unset."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir() or configured
    if not runs_on_one_machine(spark.sparkContext.master):
        raise WorkspaceError("set spark.checkpoint.dir to a folder that all executors share, or give the job an output path")
    local = tempfile.mkdtemp(prefix="farelens-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir() or local


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no other run uses, under the workspace, for one job's output."""
    return f"{workspace_root(spark).rstrip('/')}/farelens/{job}/{uuid.uuid4().hex}"
