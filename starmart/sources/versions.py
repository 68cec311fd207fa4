"""Tables stored as numbered versions.

A new version is written beside the old ones and counts once it is complete, so a
run that stops while writing never leaves a table missing or half replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.session import path_exists


def version_path(path: str, number: int) -> str:
    return f"{path.rstrip('/')}/version={number}"


def write_version(df: DataFrame, path: str, number: int) -> None:
    """Store ``df`` as version ``number``, replacing an earlier attempt at it."""
    df.write.mode("overwrite").parquet(version_path(path, number))


def complete_versions(spark: SparkSession, path: str, after: int = -1) -> list[int]:
    """Numbers of the completely written versions above ``after``, ascending."""
    if not path_exists(spark, path):
        return []
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    names = [f.getPath().getName() for f in folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder)]
    found = [int(name.removeprefix("version=")) for name in names if name.startswith("version=")]
    return sorted(n for n in found if n > after and path_exists(spark, f"{version_path(path, n)}/_SUCCESS"))


def newest_version(spark: SparkSession, path: str) -> DataFrame:
    """The current contents of the table at ``path``."""
    return spark.read.parquet(version_path(path, complete_versions(spark, path)[-1]))
