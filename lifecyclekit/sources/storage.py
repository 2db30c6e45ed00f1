"""Stored intermediate tables in the cluster's shared folder.

Long plans are cut by writing a table and reading it back. The folder is the
one the session names in ``spark.checkpoint.dir`` (or the SparkContext
checkpoint folder), which on a cluster is shared storage that survives the
loss of executors. Each store goes to a fresh sub-folder, so a run never
overwrites another run's files.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str | None:
    """The shared folder that the session names, if any."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return folder.rstrip("/") if folder else None


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for stored tables and stream state, from the session."""
    folder = shared_folder(spark)
    if not folder:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a folder that every executor can reach"
        )
    return folder


def new_folder(base: str, name: str) -> str:
    """A fresh, unique sub-folder path of ``base`` for ``name``."""
    return f"{base.rstrip('/')}/{name}/{uuid.uuid4().hex}"


def store_table(df: DataFrame, folder: str) -> DataFrame:
    """Writes ``df`` as Parquet to ``folder`` (which must not exist) and reads it back.

    The returned DataFrame has a short lineage: a lost executor re-reads the
    stored files instead of recomputing the plan that produced them.
    """
    df.write.mode("errorifexists").parquet(folder)
    return df.sparkSession.read.parquet(folder)


_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


def store_in_shared_dir(df: DataFrame, name: str) -> DataFrame:
    """Stores ``df`` under a new folder of the session's shared folder."""
    folder = new_folder(shared_dir(df.sparkSession), name)
    if _passing.get() is not None:
        _passing.get().append(folder)
    return store_table(df, folder)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Deletes, at its end, the tables that ``store_in_shared_dir`` has stored inside it.

    Nothing that is used later may read them: store the result with ``store_table``.
    """
    before = _passing.set([])
    try:
        yield
    finally:
        for folder in _passing.get():
            path, fs = _fs(spark, folder)
            fs.delete(path, True)
        _passing.reset(before)


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark._jsc.hadoopConfiguration())


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of ``folder`` (empty when it does not exist)."""
    jpath, fs = _fs(spark, folder)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath))


def write_marker(spark: SparkSession, path: str) -> None:
    """Creates an empty marker file at ``path``; fails if it already exists."""
    jpath, fs = _fs(spark, path)
    fs.create(jpath, False).close()


def is_folder(spark: SparkSession, path: str) -> bool:
    jpath, fs = _fs(spark, path)
    return fs.getFileStatus(jpath).isDirectory()


def list_files(spark: SparkSession, path: str) -> dict[str, list[int]]:
    """Length and time of every data file of a table: of ``path`` itself, or of all files below it."""
    jpath, fs = _fs(spark, path)
    found, at = {}, fs.listFiles(jpath, True)
    while at.hasNext():
        file = at.next()
        if file.getPath().getName()[0] not in "_.":
            found[file.getPath().toString()] = [file.getLen(), file.getModificationTime()]
    return found


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Writes a small text file in one step; fails if ``path`` exists, so only one of several writers succeeds."""
    jvm = spark._jvm
    target, fs = _fs(spark, path)
    draft = jvm.org.apache.hadoop.fs.Path(target.getParent(), f".{target.getName()}.{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    out.write(bytearray(text, "utf-8"))
    out.close()
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), spark._jsc.hadoopConfiguration())
    files.rename(draft, target, spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0))


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small text file."""
    return spark.read.text(path, wholetext=True).first()[0]


def store_version(df: DataFrame, path: str) -> DataFrame:
    """Stores ``df`` as the newest version of the table at ``path`` and reads it back; older versions stay."""
    spark = df.sparkSession
    folder = f"{path}/versions/{uuid.uuid4().hex}"
    stored = store_table(df, folder)
    published = [n for n in list_names(spark, f"{path}/published") if n.endswith(".txt")]
    number = int(published[-1].removesuffix(".txt")) + 1 if published else 1
    publish_text(spark, f"{path}/published/{number:08d}.txt", folder)
    return stored


def latest_version(spark: SparkSession, path: str) -> str | None:
    """The folder of the newest version of the table at ``path``, or None if there is none."""
    published = [n for n in list_names(spark, f"{path}/published") if n.endswith(".txt")]
    return read_text(spark, f"{path}/published/{published[-1]}") if published else None


def place_for(spark: SparkSession, kind: str, tables: str) -> str:
    """The lasting place in the shared folder of what is stored for one set of tables."""
    return f"{shared_dir(spark)}/{kind}/{hashlib.sha1(tables.rstrip('/').encode()).hexdigest()[:16]}"
