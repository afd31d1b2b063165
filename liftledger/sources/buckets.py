"""Tables bucketed by user ID, matching the hash partitioning that Spark uses for joins.

Tables with the same bucket count can be joined and aggregated by user without a shuffle. Spark
reads bucketing metadata only from its catalog, so each table is registered as an external table.
The catalog entry holds no data and is recreated in any session where it is missing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from liftledger.columns import USER
from liftledger.sources.files import CommitLog, qualified_path
from liftledger.sources.schemas import Schema, to_ddl
from liftledger.sources.tables import local_frame


def read_bucket_count(spark: SparkSession, path: str) -> int | None:
    """Return the bucket count of the table at ``path``, or None if it is not bucketed."""
    return CommitLog(spark, f"{path}/_buckets").read().get("buckets")


@dataclass(frozen=True)
class BucketedFiles:
    """A Parquet table with Hive-style partitions on ``by`` and one file per partition and bucket."""

    spark: SparkSession
    path: str
    schema: Schema
    by: Sequence[str]
    buckets: int

    def write(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``. Already bucketed rows keep their buckets."""
        if not read_bucket_count(self.spark, self.path):
            CommitLog(self.spark, f"{self.path}/_buckets").commit(
                {"buckets": self.buckets}
            )
        table_name = self._catalog_entry()
        bucketed_df = df.repartition(self.buckets, USER)
        bucketed_df.select(self.spark.table(table_name).columns).write.insertInto(
            table_name, overwrite=True
        )

    def read(self, partition_paths: Sequence[str]) -> DataFrame:
        """Read the partitions at the given relative ``column=value`` paths."""
        if not partition_paths:
            return local_frame(self.spark, [], self.schema)
        table_name = self._catalog_entry()
        specs = (
            path.replace("=", "='").replace("/", "', ") + "'"
            for path in partition_paths
        )
        partition_clauses = " ".join(f"PARTITION ({spec})" for spec in specs)
        self.spark.sql(
            f"ALTER TABLE {table_name} ADD IF NOT EXISTS {partition_clauses}"
        )
        self.spark.catalog.refreshTable(table_name)
        path_expr = " || '/' || ".join(f"'{column}=' || {column}" for column in self.by)
        path_literals = ", ".join(f"'{path}'" for path in partition_paths)
        df = (
            self.spark.table(table_name)
            .filter(f"({path_expr}) IN ({path_literals})")
            .select(*self.schema)
        )
        # A union preserves bucketing only if the bucket column has no table qualifier.
        return df.withMetadata(USER, {"buckets": self.buckets})

    def _catalog_entry(self) -> str:
        location = qualified_path(self.spark, self.path)
        table_name = f"liftledger_{hashlib.sha256(location.encode()).hexdigest()[:16]}_{self.buckets}"
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {table_name} ({to_ddl(self.schema)})
                USING parquet OPTIONS (partitionOverwriteMode 'dynamic')
                PARTITIONED BY ({", ".join(self.by)})
                CLUSTERED BY ({USER}) SORTED BY ({USER}) INTO {self.buckets} BUCKETS
                LOCATION '{escaped_location}'"""
        )
        return table_name
