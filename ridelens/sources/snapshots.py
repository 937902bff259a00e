"""Committed snapshot folders: how jobs publish tables they rewrite.

A table root holds ``snapshot=<n>/`` folders; a snapshot counts only once a
``_COMMITTED`` marker is written after all of its files. Readers take the
newest committed snapshot, so a job that dies half-way leaves the previous
table in place. Streaming sinks number snapshots by micro-batch id, which
makes a replayed batch recognisable (its snapshot is already committed).
Paths go through Hadoop's FileSystem API, so any cluster file system works.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

MARKER = "_COMMITTED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def list_snapshots(spark: SparkSession, root: str) -> list[tuple[int, str, bool]]:
    """(number, path, committed) for every snapshot folder under ``root``, in order."""
    fs, hroot = _fs(spark, root)
    if not fs.exists(hroot):
        return []
    jvm = spark.sparkContext._jvm
    out = []
    for st in fs.listStatus(hroot):
        name = st.getPath().getName()
        if name.startswith("snapshot="):
            done = fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), MARKER))
            out.append((int(name.split("=", 1)[1]), st.getPath().toString(), done))
    return sorted(out)


def newest_snapshot(spark: SparkSession, root: str, before: int | None = None) -> str | None:
    """Newest committed snapshot (optionally numbered below ``before``), or None."""
    done = [p for n, p, ok in list_snapshots(spark, root) if ok and (before is None or n < before)]
    return done[-1] if done else None


def snapshot_path(root: str, number: int) -> str:
    return f"{root.rstrip('/')}/snapshot={number}"


def is_committed(spark: SparkSession, root: str, number: int) -> bool:
    fs, hpath = _fs(spark, snapshot_path(root, number) + "/" + MARKER)
    return bool(fs.exists(hpath))


def next_number(spark: SparkSession, root: str) -> int:
    snaps = list_snapshots(spark, root)
    return snaps[-1][0] + 1 if snaps else 0


def commit(spark: SparkSession, root: str, number: int) -> None:
    """Mark snapshot ``number`` complete."""
    fs, hpath = _fs(spark, snapshot_path(root, number) + "/" + MARKER)
    fs.create(hpath, True).close()


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def remove_tree(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created (callers pass only folders they made)."""
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hpath = _fs(spark, path)
    fs.create(hpath, True).close()
