"""Scratch storage for iterative jobs.

Iterative graph jobs build a new DataFrame from the previous one every round.
Left alone, the logical plan grows with each round and a lost executor would
have to replay every round from the start.  ``Scratch`` cuts the lineage by
writing intermediate tables as Parquet under the folder that the session names
in ``spark.checkpoint.dir`` (a folder every executor can reach) and reading
them back.  Reading back also gives the optimizer exact file sizes, so its
broadcast decisions rest on measured sizes rather than on estimates that
compound over rounds.

Only folders that a ``Scratch`` created itself are ever removed.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Observation, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables, from the session settings.

    ``spark.checkpoint.dir`` is read first, then the SparkContext's checkpoint
    folder.  When neither is set and the session runs in local mode, a fresh
    temporary folder is created and registered, since every task then runs on
    this machine.  On a cluster an unset folder is an error: a machine-local
    folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="graphloom-checkpoints-")
        sc.setCheckpointDir(local)
        return local
    raise ValueError(
        "spark.checkpoint.dir is not set; point it at a folder that all executors share"
    )


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty if it is absent)."""
    fs, hpath = _hadoop_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def delete_path(spark: SparkSession, path: str) -> None:
    fs, hpath = _hadoop_path(spark, path)
    fs.delete(hpath, True)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file through the Hadoop file system, replacing it."""
    fs, hpath = _hadoop_path(spark, path)
    stream = fs.create(hpath, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _hadoop_path(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


class Scratch:
    """A private folder of intermediate tables under the checkpoint root.

    Use as a context manager; ``close`` removes the folder and everything in
    it, which this object alone created.  Tables that must outlive the job are
    written elsewhere by the caller.
    """

    def __init__(self, spark: SparkSession, label: str, root: str | None = None):
        self.spark = spark
        self.owned = root is None
        base = checkpoint_root(spark) if root is None else root.rstrip("/")
        self.root = (
            f"{base}/graphloom/{label}-{uuid.uuid4().hex}" if root is None else base
        )
        self._count = 0
        self._paths: dict[int, str] = {}

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc) -> None:
        self.close()

    def new_path(self, name: str = "t") -> str:
        self._count += 1
        return f"{self.root}/{self._count:05d}-{name}"

    def write(
        self,
        df: DataFrame,
        name: str = "t",
        observe: Iterable[Column] = (),
        path: str | None = None,
    ) -> tuple[DataFrame, dict]:
        """Write ``df`` as Parquet, read it back, and return it with metrics.

        ``observe`` holds aggregate expressions that are computed in the same
        job as the write (through an ``Observation``), so reading a sum or a
        count of the table costs no second pass over the data.
        """
        target = path or self.new_path(name)
        exprs = list(observe)
        if exprs:
            obs = Observation(f"graphloom_{uuid.uuid4().hex}")
            df.observe(obs, *exprs).write.mode("overwrite").parquet(target)
            metrics = dict(obs.get)
        else:
            df.write.mode("overwrite").parquet(target)
            metrics = {}
        # With the schema given, Spark needs no job to read it from the files.
        table = self.spark.read.schema(df.schema).parquet(target)
        self._paths[id(table)] = target
        return table, metrics

    def together(self, tables: list[DataFrame]) -> DataFrame:
        """The rows of several tables returned by :meth:`write`, read by one scan."""
        paths = [self._paths[id(table)] for table in tables]
        return self.spark.read.schema(tables[0].schema).parquet(*paths)

    def release(self, df: DataFrame | None) -> None:
        """Remove the files behind a table returned by :meth:`write`."""
        if df is None:
            return
        target = self._paths.pop(id(df), None)
        if target is not None:
            delete_path(self.spark, target)

    def close(self) -> None:
        if self.owned:
            delete_path(self.spark, self.root)
