"""A folder of immutable table versions: the newest complete version is current.

Each commit writes a new `v=<n>` folder; Spark's commit protocol writes
`_SUCCESS` only when every task has committed, so a failed or interrupted write
leaves the previous version current. Readers never see a table being
overwritten. One writer at a time is assumed.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from revlens.session import shuffles_removed

_VERSION = re.compile(r"^v=(\d+)$")


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path, jvm


def _children(spark: SparkSession, root: str, pattern: re.Pattern) -> list[int]:
    """The numbers of the child folders of `root` whose name matches `pattern`, ascending."""
    fs, path, _ = _fs(spark, root)
    if not fs.exists(path):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(path) if status.isDirectory()]
    return sorted(int(m.group(1)) for m in map(pattern.match, names) if m)


def _is_complete(spark: SparkSession, root: str, version: int) -> bool:
    fs, path, jvm = _fs(spark, version_path(root, version))
    return fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS"))


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Version numbers under `root` whose write completed, ascending."""
    return [v for v in _children(spark, root, _VERSION) if _is_complete(spark, root, v)]


def newest_version(spark: SparkSession, root: str) -> int | None:
    """The last version under `root` whose write completed; older ones aren't looked at."""
    return next((v for v in reversed(_children(spark, root, _VERSION)) if _is_complete(spark, root, v)), None)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version:08d}"


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest committed version, or None when nothing was committed yet."""
    version = newest_version(spark, root)
    return None if version is None else spark.read.parquet(version_path(root, version))


def commit(df: DataFrame, root: str) -> DataFrame:
    """Write `df` as the next version and return a reader over it.

    The next number follows every existing version folder, complete or not, so an
    interrupted earlier write is left in place (and ignored) rather than replaced.
    """
    spark = df.sparkSession
    existing = _children(spark, root, _VERSION)
    target = version_path(root, existing[-1] + 1 if existing else 1)
    with shuffles_removed(spark):
        df.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def discard(spark: SparkSession, root: str, version: int) -> None:
    """Delete a version that the calling run has written itself and replaced since."""
    fs, path, _ = _fs(spark, version_path(root, version))
    fs.delete(path, True)


_EPOCH = re.compile(r"^epoch=(\d+)$")


def commit_epoch(df: DataFrame, root: str, epoch: int) -> None:
    """Write one micro-batch's output as a new version under `<root>/epoch=<n>`.

    A replayed micro-batch adds a newer version for its epoch; readers take one
    complete version per epoch, so the replay replaces the earlier attempt
    without deleting it.
    """
    commit(df, f"{root.rstrip('/')}/epoch={epoch}")


def read_epochs(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest complete version of every epoch under `root`, as one table."""
    paths = []
    for epoch in _children(spark, root, _EPOCH):
        folder = f"{root.rstrip('/')}/epoch={epoch}"
        version = newest_version(spark, folder)
        if version is not None:
            paths.append(version_path(folder, version))
    return spark.read.parquet(*paths) if paths else None
