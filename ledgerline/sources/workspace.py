"""Shared working folders for jobs that publish files or keep stream state.

Jobs write under the folder the cluster names in ``spark.checkpoint.dir``,
which every executor can reach. A machine-local temporary folder would
vanish with its executor, so there is no fallback to one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write need a folder "
            "that every executor can reach"
        )
    return root.rstrip("/")


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared root for one run of a job."""
    return f"{shared_root(spark)}/ledgerline/{label}-{uuid.uuid4().hex[:12]}"


def unique_name(label: str) -> str:
    """A catalog or view name that no other run of the same job uses."""
    return f"{label}_{uuid.uuid4().hex[:12]}"
