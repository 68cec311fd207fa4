"""Session helpers: the shared scratch folder, staged tables and fresh output locations.

Intermediate tables that cut lineage (for example the staged sort of a global
ranking) are written under the folder the cluster names in
``spark.checkpoint.dir``, or under the session's warehouse folder where that is
not set.  It must be shared by the driver and all executors.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
_staged_paths: list[str] = []  # what ``staged`` wrote since the last ``remove_staged``


def scratch_root(spark: SparkSession) -> str:
    """The shared scratch folder of this session.

    On a cluster, a folder on the local disk of one machine is no place to share tables, so
    there the setting is needed unless the warehouse lies on shared storage."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        on_one_machine = spark.conf.get("spark.master", "local").startswith("local")
        if not on_one_machine and (warehouse.startswith("file:") or "://" not in warehouse):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors share")
        root = f"{warehouse}/_scratch"
    return root.rstrip("/")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the scratch folder and read it back, so that later steps neither
    recompute it nor depend on the executors that made it."""
    path = fresh_path(df.sparkSession, name)
    _staged_paths.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_staged(spark: SparkSession) -> int:
    """Delete the tables that ``staged`` wrote in this process, and return how many there were.

    Call it when the results of the jobs run so far are written: a DataFrame that still reads a
    staged table fails afterwards."""
    removed = 0
    while _staged_paths:
        location = spark._jvm.org.apache.hadoop.fs.Path(_staged_paths.pop())
        removed += location.getFileSystem(spark._jsc.hadoopConfiguration()).delete(location, True)
    return removed


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system that Spark can open."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()).exists(location)


def matching_paths(spark: SparkSession, pattern: str) -> list[tuple[str, bool]]:
    """Names of the files and folders that a glob pattern finds, and whether each is a folder."""
    location = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = location.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(location)
    return [(f.getPath().getName(), f.isDirectory()) for f in found or []]


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused location under the scratch folder for one run of a job step."""
    return f"{scratch_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(root: str, name: str) -> str:
    """Location of a named table under a folder."""
    return os.path.join(root, name) if "://" not in root else f"{root.rstrip('/')}/{name}"


def run_concurrently(tasks: dict, max_workers: int = 6) -> dict:
    """Run independent Spark actions from driver threads so their jobs overlap.

    ``tasks`` maps a name to a function of no arguments; returns name -> result
    in the same order.  The first failure is raised after all tasks finish.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: fut.result() for name, fut in futures.items()}
