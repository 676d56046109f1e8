"""Idempotent writers: a rerun overwrites the previous output."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter

from tillcast import workspace

# Name prefixes of Spark's data files, markers and checksums.
_SPARK_OUTPUT_PREFIXES = ("part-", ".part-", "_SUCCESS", "._SUCCESS", "_temporary")


def _safe_overwrite_writer(
    df: DataFrame, folder: str, *partition_cols: str
) -> DataFrameWriter:
    """Return an overwrite writer. Raise if ``folder`` has non-Spark files, so a mistyped path cannot delete them."""
    prefixes = (*_SPARK_OUTPUT_PREFIXES, *[f"{column}=" for column in partition_cols])
    unexpected = [
        name
        for name in workspace.list_names(df.sparkSession, folder)
        if not name.startswith(prefixes)
    ]
    if unexpected:
        raise FileExistsError(
            f"Refusing to replace {folder}: {unexpected[0]!r} is not earlier output"
        )
    return df.write.mode("overwrite").partitionBy(*partition_cols)


def write_table(df: DataFrame, folder: str, *partition_cols: str) -> DataFrame:
    """Write a Parquet table and return a DataFrame that reads it back."""
    _safe_overwrite_writer(df, folder, *partition_cols).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder).select(*df.columns)


def write_ordered_csv(df: DataFrame, folder: str, *sort_cols: str) -> None:
    """Write CSV files with headers, ascending by ``sort_cols`` in file name order. Each task writes one range."""
    _safe_overwrite_writer(df.orderBy(*sort_cols), folder).csv(
        folder,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def overwrite_month_partitions(df: DataFrame, folder: str) -> DataFrame:
    """Overwrite the ``year_month`` partitions present in ``df`` and return the full table.

    Other partitions are unchanged. Rebalancing coalesces small months into a few files and splits large ones.
    """
    writer = df.hint("rebalance", "year_month").write.partitionBy("year_month")
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder).select(*df.columns)
