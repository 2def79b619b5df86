"""The shared work folder where jobs store tables and intermediate results.

On a cluster this is the folder named by ``spark.checkpoint.dir``, which every
executor and the Spark driver can reach (HDFS, object storage, a shared mount).
Only when the session has none, as in a local run, a fresh local folder is
created and set as the session's checkpoint folder.
"""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


def work_root(spark: SparkSession) -> str:
    """The session's shared work folder (``spark.checkpoint.dir``), set locally if unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="ledgerflow-")
        log.warning("spark.checkpoint.dir is not set; using local folder %s", root)
        spark.conf.set("spark.checkpoint.dir", root)
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the work folder, unique to this call so runs never collide."""
    return "/".join([work_root(spark), "ledgerflow", uuid.uuid4().hex[:12], *parts])


def result_path(spark: SparkSession, name: str) -> str:
    """The fixed folder under the work folder where the table ``name`` is stored."""
    return "/".join([work_root(spark), "ledgerflow", "tables", name])
