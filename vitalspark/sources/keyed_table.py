"""A stored table with one row per key, of which a merge rewrites only what changes.

Rows lie in buckets by a hash of their key. A merge writes new files for the
buckets that it changes and then a list of which folder holds each bucket now.
The list is the commit: without its marker, readers keep the one before, so an
interrupted merge leaves the table as it was and can be run again.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitalspark.operators.curate import NATURAL_KEY, ORDER, latest_per_key
from vitalspark.operators.sizing import materialized
from vitalspark.session import list_dirs, path_exists

BUCKET = "__bucket"


def buckets_for(rows: int, bucket_rows: int = 2_000_000, least: int = 16, most: int = 10_000) -> int:
    """Buckets for a table that starts with ``rows`` rows: small enough to rewrite, few enough to list."""
    return min(most, max(least, ceil(rows / bucket_rows)))


@dataclass(frozen=True)
class KeyedTable:
    """The table under ``root``: for each ``key``, the row with the greatest ``order``.

    Buckets go by the key, or by the columns ``near``, which are the same in all
    rows of a key: rows that are read together then lie together.
    """

    spark: SparkSession
    root: str
    schema: StructType
    buckets: int
    key: Sequence[str] = NATURAL_KEY
    order: Sequence[str] = ORDER
    near: Sequence[str] = ()

    def _commits(self) -> list[str]:
        return list_dirs(self.spark, f"{self.root}/commits")

    def folders(self) -> dict[int, str]:
        """The folder that holds each bucket now; empty buckets have none."""
        for path in reversed(self._commits()):
            if path_exists(self.spark, f"{path}/_SUCCESS"):
                return {r["bucket"]: r["folder"] for r in self.spark.read.parquet(path).collect()}
        return {}

    def read(self, buckets: Iterable[int] | None = None) -> DataFrame:
        """The table, or only some of its buckets."""
        folders = self.folders()
        paths = [path for bucket, path in folders.items() if buckets is None or bucket in set(buckets)]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def buckets_of(self, rows: DataFrame) -> list[int]:
        """The buckets that the keys of ``rows`` belong to."""
        return sorted(r[0] for r in rows.select(self._bucket().alias(BUCKET)).distinct().collect())

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*(self.near or self.key)), F.lit(self.buckets)).cast("int")

    def merge(self, rows: DataFrame, one_per_key: bool = False) -> list[int]:
        """Take in ``rows``; return the buckets that were rewritten for it.

        A row counts if its key is new or its order is greater than that of the
        stored row. Rows with NULL in the key are left out. Merging the same
        rows again rewrites nothing. Stored ``rows`` known to have one row per key, and no
        NULL in it, are taken as they are (``one_per_key``).
        """
        bucket = self._bucket()
        newest = rows.select(*self.schema.names)
        if not one_per_key:
            newest = materialized(latest_per_key(newest, self.key, self.order))
        newest = newest.withColumn(BUCKET, bucket)
        reached = {r[0] for r in newest.select(BUCKET).distinct().collect()}
        if reached.isdisjoint(self.folders()):
            # Nothing is stored there yet, so every row is news and there is nothing to join.
            if reached:
                self._write(newest, len(reached))
            return sorted(reached)
        known = self.read(reached).select(*self.key, F.struct(*self.order).alias("__known"))
        is_news = F.col("__known").isNull() | (F.struct(*self.order) > F.col("__known"))
        news = newest.join(known, list(self.key), "left").where(is_news).select(*newest.columns)
        changed = sorted(r[0] for r in news.select(BUCKET).distinct().collect())
        if changed:
            kept = self.read(changed).join(news.select(*self.key), list(self.key), "left_anti").withColumn(BUCKET, bucket)
            self._write(kept.unionByName(news), len(changed))
        return changed

    def _write(self, rows: DataFrame, buckets: int) -> None:
        """Write whole buckets into a fresh folder, then the list that makes them current."""
        path, commits = f"{self.root}/data/{uuid.uuid4().hex}", self._commits()
        rows.repartition(buckets, BUCKET).sortWithinPartitions(BUCKET, *self.key).write.partitionBy(BUCKET).parquet(path)
        written = {int(folder.rpartition("=")[2]): folder for folder in list_dirs(self.spark, path) if "=" in folder.rpartition("/")[2]}
        listed = self.spark.createDataFrame(sorted((self.folders() | written).items()), "bucket int, folder string")
        # Numbers go up by one, past interrupted commits too; a second merge at the same time fails here.
        number = int(commits[-1].rpartition("/")[2]) + 1 if commits else 0
        listed.coalesce(1).write.parquet(f"{self.root}/commits/{number:09d}")
