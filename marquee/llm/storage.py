"""Shared working storage of the text operators.

Intermediate tables and binary files go to the folder that the session names
in ``spark.checkpoint.dir``; every executor and the driver can read it, so a
lost executor costs only its unfinished tasks.
"""

from __future__ import annotations

import posixpath
import uuid

from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession

from marquee.plans.store import work_root


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder path under the shared working folder that no other run uses."""
    return f"{work_root(spark)}/llm/{name}-{uuid.uuid4().hex}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet to shared storage and return it as read back."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class StageFolder:
    """The intermediate tables of one job, together in a folder of their own.

    They stay there, since the job's result is read from them later.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.path = spark, new_folder(spark, name)

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.path}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def open_folder(folder: str) -> tuple[arrow_fs.FileSystem, str]:
    """The file system of ``folder`` and its path there, for tasks that write or range-read binary files."""
    if "://" in folder or folder.startswith("file:"):
        return arrow_fs.FileSystem.from_uri(folder if "://" in folder else "file://" + folder[5:])
    return arrow_fs.LocalFileSystem(), folder


def new_file(folder: str, stem: str, suffix: str):
    """Open a new file of this task attempt; returns its name and an output stream.

    A retried or speculative attempt writes a file of its own.  Callers return
    the name in a row that Spark commits, so only finished attempts are read.
    """
    fs, path = open_folder(folder)
    fs.create_dir(path, recursive=True)
    name = f"{stem}-{uuid.uuid4().hex[:12]}{suffix}"
    return name, fs.open_output_stream(posixpath.join(path, name))
