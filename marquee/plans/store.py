"""Materialised stages of the catalog jobs.

A job that feeds several later steps (the raw tables, the catalog, the
serving table) is written once as Parquet to shared storage and read back.
That cuts the lineage, so a lost executor re-reads a finished stage instead of
recomputing the feeds, and every later query starts from a compact columnar
table.

Stages live in a folder named for the input folder, the state of the tables in
it and that of the code.  When new data lands, that state changes and the stages are built anew;
while it stays, a finished stage serves every later job, also one of another
application that restarts after a stop.  A stage counts as finished once Spark
has committed it (its ``_SUCCESS`` marker).
"""

from __future__ import annotations

import functools
import hashlib
import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from marquee import __version__
from marquee.sources.tables import SCHEMAS

#: Stage folders by input folder, held while a job runs so that all its stages see one state of the input.
_HELD: ContextVar[dict[str, str] | None] = ContextVar("held_stage_folders", default=None)


def work_root(spark: SparkSession) -> str:
    """The shared working folder named by the session's checkpoint setting.

    When the session names none, a folder under the session's warehouse
    location (shared table storage on a cluster) is used and also set as the
    checkpoint folder, so ``DataFrame.checkpoint`` works too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        root = f"{warehouse}/_marquee_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def _location(base: str) -> str:
    return os.path.abspath(base) if "://" not in base else base.rstrip("/")


def _digest(text: str) -> str:
    return hashlib.sha1(text.encode()).hexdigest()[:12]


def _path(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def finished(spark: SparkSession, path: str) -> bool:
    """Whether Spark has committed the output in folder ``path``."""
    marker, fs = _path(spark, f"{path}/_SUCCESS")
    return fs.exists(marker)


def input_state(spark: SparkSession, base: str) -> str:
    """A short text that changes when files of the landed tables in ``base`` are added, removed or rewritten."""
    folder, fs = _path(spark, _location(base))
    tables = []
    for status in fs.listStatus(folder) if fs.exists(folder) else []:
        name = status.getPath().getName()
        if name.removesuffix(".parquet") in SCHEMAS:
            size = fs.getContentSummary(status.getPath()) if status.isDirectory() else None
            tables.append((name, status.getModificationTime(),
                           (size.getLength(), size.getFileCount()) if size else status.getLen()))
    return _digest(repr(sorted(tables)))


@functools.cache
def _code_state() -> str:
    """A short text that changes with the code of the jobs, so that no stage of older code is read."""
    parts = [part for name in ("functions", "operators", "plans", "sources") for part in files("marquee").joinpath(name).iterdir()]
    return _digest("".join(p.read_text(encoding="utf-8") for p in sorted(parts, key=str) if p.name.endswith(".py")))


def table_root(spark: SparkSession, base: str) -> str:
    """The folder of tables that persist while the input of ``base`` changes."""
    return f"{work_root(spark)}/marquee-{__version__}/{_digest(_location(base))}"


def stage_root(spark: SparkSession, base: str) -> str:
    held = (_HELD.get() or {}).get(_location(base))
    return held or f"{table_root(spark, base)}/{input_state(spark, base)}-{_code_state()}"


@contextmanager
def stages_in(base: str, root: str) -> Iterator[None]:
    """Keep the stages of ``base`` in folder ``root`` for the duration of the block."""
    token = _HELD.set((_HELD.get() or {}) | {_location(base): root})
    try:
        yield
    finally:
        _HELD.reset(token)


def stage(spark: SparkSession, base: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Return stage ``name`` for the present input in ``base``, building and writing it if it is not there."""
    root = stage_root(spark, base)
    path = f"{root}/{name}"
    if not finished(spark, path):
        with stages_in(base, root):
            build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def output_path(spark: SparkSession, base: str, name: str) -> str:
    """A folder for a job's own written output (reports, models, exports) of the present input."""
    return f"{stage_root(spark, base)}/out/{name}"
