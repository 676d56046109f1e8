"""Transaction log storage optimized for feature builds: partitioned by month and bucketed by customer.

```
<folder>/000001/ordinary/year_month=<m>/   one file per bucket, sorted by customer
<folder>/000001/hot/year_month=<m>/        the few hot keys that would skew a bucket, in evenly sized files
<folder>/000001/layout.json
```

Lines are shuffled once, on write. Each read task then scans one bucket's files for the requested months and has the
full history of its customers, so grouping by customer needs no shuffle. A hot key is read by many tasks, and only
their partial aggregates are shuffled.
"""

from __future__ import annotations

import hashlib
import json
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillcast import workspace
from tillcast.functions.months import month_key, month_of
from tillcast.operators.history import attributable_lines, mark_month_partitioned
from tillcast.sources.tables import TRANSACTION_SCHEMA

LINES_PER_BUCKET = 5_000_000

# A customer is a hot key if its row count exceeds this fraction of the average bucket size.
HOT_KEY_FRACTION = 0.25

_SCHEMA = StructType([*TRANSACTION_SCHEMA, StructField("year_month", StringType())])


def _table_name(*key_parts: object) -> str:
    return f"tillcast_log_{hashlib.sha256(repr(key_parts).encode()).hexdigest()[:20]}"


class OrderLog:
    """Versioned transaction log under ``folder``. Changed input creates a new version, and reads use the latest."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = workspace.qualify_path(spark, folder)

    def store(self, lines: DataFrame, buckets: int | None = None) -> None:
        """Write the lines with a customer and a date, keeping duplicates, unless the latest version already matches.

        Defaults to one bucket per ``LINES_PER_BUCKET`` lines, with at least one bucket per core.
        """
        lines = attributable_lines(lines).select(*TRANSACTION_SCHEMA.names)
        # xxhash64 skips nulls, so also hash a null indicator for each column.
        row_hash = F.xxhash64(*lines.columns, *map(F.isnull, lines.columns)).cast(
            "decimal(28,0)"
        )
        by_customer = lines.groupBy("customer_id").agg(
            F.count("*").alias("lines"), F.sum(row_hash).alias("digest")
        )
        key_stats = workspace.materialize(by_customer)
        count, checksum = (
            int(total or 0)
            for total in key_stats.agg(F.sum("lines"), F.sum("digest")).first()
        )

        versions = self._editions()
        latest = self._layout(versions[-1]) if versions else {}
        if (latest.get("lines"), latest.get("content")) == (
            count,
            checksum,
        ) and buckets in (None, latest["buckets"]):
            return
        buckets = buckets or max(
            math.ceil(count / LINES_PER_BUCKET),
            self._spark.sparkContext.defaultParallelism,
        )
        version_path = f"{self._folder}/{int(versions[-1]) + 1 if versions else 1:06d}"
        staging_path = workspace.make_staging_path(version_path)

        # Safe to broadcast: there are at most four times as many hot keys as buckets.
        hot_keys = F.broadcast(
            key_stats.filter(
                F.col("lines") > HOT_KEY_FRACTION * count / buckets
            ).select("customer_id")
        )
        dated_df = lines.withColumn("month", month_of("order_date"))
        self._write_buckets(
            dated_df.join(hot_keys, "customer_id", "left_anti"),
            buckets,
            f"{staging_path}/ordinary",
        )
        hot_lines = dated_df.join(hot_keys, "customer_id", "left_semi").hint(
            "rebalance", "month"
        )
        self._named_months(hot_lines).write.partitionBy("year_month").parquet(
            f"{staging_path}/hot"
        )
        layout = {"lines": count, "content": checksum, "buckets": buckets}
        workspace.write_file(
            self._spark, f"{staging_path}/layout.json", json.dumps(layout).encode()
        )
        workspace.publish(self._spark, staging_path, version_path)

    def read(self) -> list[DataFrame]:
        """Return the bucketed lines and the hot-key lines. History filters prune month partitions in both.

        Spark only gets bucketing metadata from the catalog, so the latest version is registered as an external table.
        """
        if not (versions := self._editions()):
            raise FileNotFoundError(f"No log has been stored in {self._folder}")
        version_path = f"{self._folder}/{versions[-1]}"
        layout = self._layout(versions[-1])
        table = _table_name(version_path, layout)
        location = f"{version_path}/ordinary".replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({_SCHEMA.toDDL()}) USING parquet PARTITIONED BY (year_month) "
            f"CLUSTERED BY (customer_id) INTO {layout['buckets']} BUCKETS LOCATION '{location}'"
        )
        self._spark.catalog.recoverPartitions(table)
        dfs = self._spark.table(table), self._spark.read.schema(_SCHEMA).parquet(
            f"{version_path}/hot"
        )
        return [mark_month_partitioned(df, "year_month") for df in dfs]

    @staticmethod
    def _named_months(df: DataFrame) -> DataFrame:
        return df.withColumn("year_month", month_key("month")).drop("month")

    def _write_buckets(self, df: DataFrame, buckets: int, folder: str) -> None:
        """Repartition by the bucket key and write one file per bucket and month."""
        table = _table_name(folder)
        repartitioned_df = self._named_months(df.repartition(buckets, "customer_id"))
        writer = (
            repartitioned_df.write.partitionBy("year_month")
            .bucketBy(buckets, "customer_id")
            .sortBy("customer_id")
        )
        writer.saveAsTable(table, "parquet", path=folder)
        # Dropping an external table removes the catalog entry but keeps the data files.
        self._spark.sql(f"DROP TABLE {table}")

    def _editions(self) -> list[str]:
        return [
            name
            for name in workspace.list_names(self._spark, self._folder)
            if name.isdigit()
        ]

    def _layout(self, version: str) -> dict:
        return json.loads(
            workspace.read_file(self._spark, f"{self._folder}/{version}/layout.json")
        )
