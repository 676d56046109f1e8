"""Transaction log archive, partitioned by calendar month so each month can be read or reloaded independently."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillcast.functions.amounts import net_sum
from tillcast.functions.months import month_key
from tillcast.operators.history import (
    attributable_lines,
    mark_month_partitioned,
    is_attributable,
    filter_to_month,
)
from tillcast.sources.outputs import overwrite_month_partitions, write_table
from tillcast.sources.tables import ORDER_LINES

_SCHEMA = StructType([*ORDER_LINES.schema, StructField("year_month", StringType())])


class OrderArchive:
    """Stores order lines in ``<folder>/lines/year_month=...``, or in ``quarantine`` if customer or date is missing."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._lines = f"{folder}/lines"
        self._quarantine = f"{folder}/quarantine"

    def load(self, lines: DataFrame) -> None:
        """Write complete months as is, then reconcile the stored and quarantined row counts against the input.

        Other month partitions are preserved. Quarantine paths use a content hash, so distinct loads do not collide.
        """
        month = F.when(is_attributable(), month_key("order_date"))
        digest = F.sha1(
            F.concat_ws(
                ":",
                F.count("*"),
                F.sum(F.xxhash64(*lines.columns).cast("decimal(28,0)")),
            )
        )
        n_input, months, load_id = lines.agg(
            F.count("*"), F.collect_set(month), digest
        ).first()
        overwrite_month_partitions(
            attributable_lines(lines).withColumn("year_month", month), self._lines
        )
        n_stored = self.read(*months).count() if months else 0
        n_quarantined = write_table(
            lines.filter(~is_attributable()), f"{self._quarantine}/load-{load_id}"
        ).count()
        if n_stored + n_quarantined != n_input:
            raise RuntimeError(
                f"{n_input} lines came in, but {n_stored} are stored and {n_quarantined} quarantined"
            )

    def reload_month(self, lines: DataFrame, year_month: str) -> None:
        """Overwrite one month's partition with the matching rows of ``lines``, leaving other partitions unchanged."""
        write_table(
            filter_to_month(lines, year_month), f"{self._lines}/year_month={year_month}"
        )

    def read(self, *months: str) -> DataFrame:
        """Read the archived lines. Passing ``months`` prunes partitions, as does any history filter."""
        stored_df = mark_month_partitioned(
            self._spark.read.schema(_SCHEMA).parquet(self._lines), "year_month"
        )
        return (
            stored_df.filter(F.col("year_month").isin(*months)) if months else stored_df
        )

    def quarantined(self) -> DataFrame:
        """Read the lines quarantined for a missing customer or date, across all loads."""
        return self._spark.read.schema(ORDER_LINES.schema).parquet(
            self._quarantine, recursiveFileLookup=True
        )

    def control_totals(self) -> DataFrame:
        """Return line, customer and order counts, spend and date range for each archived month."""
        return (
            self.read()
            .groupBy("year_month", "customer_id", "order_id")
            .agg(
                F.count("*").alias("line_count"),
                F.sum("total").alias("spend"),
                F.min("order_date").alias("first_date"),
                F.max("order_date").alias("last_date"),
            )
            .groupBy("year_month")
            .agg(
                F.sum("line_count").alias("line_count"),
                F.count_distinct("customer_id").alias("customers"),
                F.count_distinct("order_id").alias("order_count"),
                net_sum("spend").alias("spend"),
                F.min("first_date").alias("first_date"),
                F.max("last_date").alias("last_date"),
            )
        )
