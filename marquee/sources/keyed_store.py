"""A persistent current-detail table that absorbs detail fetches in batches.

Layout under ``root``::

    v=000001/ledger/    request_ids first seen in this version
    v=000001/current/   one row per (content_type, id): the winning fetch and fetch_count
    v=000002/...

A version counts only once its ``current/_SUCCESS`` marker exists (Spark
writes it when the job commits), so a batch that dies half-way leaves the
previous version in force and is simply applied again on restart.  A batch
adds only request_ids the ledger has not seen, so re-applying a batch, or
applying an old batch after a newer one, leaves the table unchanged: the
winner is the maximum of (fetched_at, request_id) and the count grows only by
new request_ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources.feeds import DETAIL_FIELDS

KEY = ["content_type", "id"]


def current_detail_columns() -> list[str]:
    return [*KEY, "request_id", "fetched_at", "fetch_count", *DETAIL_FIELDS]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


class DetailStore:
    """Idempotent, restartable merge of detail fetches keyed by (content_type, id)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _versions(self) -> list[int]:
        fs, p, jvm = _fs(self.spark, self.root)
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(
                    f"{self.root}/{name}/current/_SUCCESS")):
                out.append(int(name[2:]))
        return sorted(out)

    def version(self) -> int:
        v = self._versions()
        return v[-1] if v else 0

    def current(self) -> DataFrame:
        v = self.version()
        if v == 0:
            return self.spark.createDataFrame([], _empty_schema(self.spark))
        return self.spark.read.parquet(f"{self.root}/v={v:06d}/current")

    def ledger(self) -> DataFrame | None:
        paths = [f"{self.root}/v={v:06d}/ledger" for v in self._versions()]
        if not paths:
            return None
        return self.spark.read.parquet(*paths)

    def apply(self, batch: DataFrame) -> int:
        """Merge one batch of detail fetches; returns the version in force.

        A batch without new request_ids writes nothing.
        """
        fetches = batch.dropDuplicates(["request_id"])
        ledger = self.ledger()
        if ledger is not None:
            fetches = fetches.join(ledger.select("request_id"), "request_id", "left_anti")
        v = self.version() + 1
        vdir = f"{self.root}/v={v:06d}"
        fetches.select("request_id").write.mode("overwrite").parquet(f"{vdir}/ledger")
        if v > 1 and self.spark.read.parquet(f"{vdir}/ledger").isEmpty():
            return v - 1
        new = fetches.select(*_fetch_columns())
        payload = DETAIL_FIELDS
        incoming = new.groupBy(*KEY).agg(
            F.max(F.struct("fetched_at", "request_id", F.struct(*payload).alias("_row"))).alias("_b"),
            F.count(F.lit(1)).alias("_n"))
        incoming = incoming.select(*KEY, "_b", "_n")
        old = self.current()
        if self.version() > 0:
            prev = old.select(*KEY, F.struct("fetched_at", "request_id",
                                             F.struct(*payload).alias("_row")).alias("_b"),
                              F.col("fetch_count").alias("_n"))
            both = prev.unionByName(incoming)
        else:
            both = incoming
        merged = both.groupBy(*KEY).agg(F.max("_b").alias("_b"), F.sum("_n").alias("fetch_count"))
        out = merged.select(*KEY, F.col("_b.request_id").alias("request_id"),
                            F.col("_b.fetched_at").alias("fetched_at"),
                            F.col("fetch_count").cast("bigint").alias("fetch_count"), "_b._row.*")
        out.write.mode("overwrite").parquet(f"{vdir}/current")
        return v


def _fetch_columns() -> list[str]:
    return [*KEY, "request_id", "fetched_at", *DETAIL_FIELDS]


def _empty_schema(spark: SparkSession):
    from marquee.sources.tables import TITLE_DETAILS_DDL
    empty = spark.createDataFrame([], TITLE_DETAILS_DDL)
    return empty.select(*KEY, "request_id", "fetched_at", F.lit(0).cast("bigint").alias("fetch_count"),
                        *DETAIL_FIELDS).schema
