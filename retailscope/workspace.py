"""Where jobs keep the files they write: models, collections, checkpoints.

Everything lives under the cluster's shared checkpoint directory
(``spark.checkpoint.dir``), so a lost executor or a restarted driver finds
the same files.  Only a local-mode session with no such setting gets a fresh
temporary directory, which is then registered as its checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from retailscope.sources.folders import file_system

_CONF_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared directory named by the session, set for local sessions only."""
    sc = spark.sparkContext
    root = sc.getConf().get(_CONF_KEY, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {_CONF_KEY} to a directory every executor can reach; "
            "jobs keep their models, collections and checkpoints there"
        )
    root = tempfile.mkdtemp(prefix="retailscope-")
    sc.setCheckpointDir(root)
    return root


def run_dir(spark: SparkSession, job: str) -> str:
    """A new directory for one run of ``job``; nothing else writes there."""
    return f"{shared_root(spark)}/retailscope/{job}/{uuid.uuid4().hex}"


def state_dir(spark: SparkSession, name: str) -> str:
    """The directory of a named job; each run under the name finds what the last one left."""
    if not name or any(c in name for c in "/:\\") or name.startswith("."):
        raise ValueError(f"not a name for a job's state: {name!r}")
    return f"{shared_root(spark)}/retailscope/named/{name}"


class StateInUse(RuntimeError):
    """Another run holds a named job's state."""


@contextmanager
def owned(spark: SparkSession, folder: str, take_over: bool = False) -> Iterator[None]:
    """Hold a named job's directory, so that a second run at the same time is refused.

    The file ``owner`` names the run and goes when the run ends, also by an error.  If
    the driver was killed it stays, and ``take_over`` lets the next run have the directory.
    """
    fs, path = file_system(spark, f"{folder}/owner")
    try:
        out = fs.create(path, take_over)
    except Py4JJavaError as error:
        if not fs.exists(path):
            raise
        raise StateInUse(f"another run holds {folder}; if it no longer runs, take its state over") from error
    out.write(f"{spark.sparkContext.applicationId}\n".encode())
    out.close()
    try:
        yield
    finally:
        fs.delete(path, False)
