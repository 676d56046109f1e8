"""Lossless, parallel reader for RFC 4180 CSV files whose quoted fields may contain line breaks.

Spark's ``multiLine`` mode reads each file in a single task, rewrites line breaks inside quotes and rounds amounts. This
reader splits files into blocks like plain text. A line starts a record if an even number of quotes precedes it in its
file, which each block derives from the quote counts of earlier blocks. This only holds for correctly quoted files, so
quoting is validated before lines are concatenated. Only records that span block boundaries are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillcast.functions.barriers import optimization_barrier
from tillcast.functions.csv_fields import (
    parse_lossless,
    field_text,
    header_layout,
    split_record,
)
from tillcast.operators.lookups import BROADCAST_ROWS, with_group_values
from tillcast.sources.csv_blocks import find_misquoted_blocks, build_record_parts
from tillcast.sources.csv_quotes import (
    has_odd_quotes,
    is_complete_record,
    find_quote_faults,
)
from tillcast.workspace import materialize_with_metrics

# A record must fit in one task, so it is rejected if the blocks enclosed by its quotes exceed this many bytes.
MAX_RECORD_BYTES = 1 << 28

_BLOCK = ("file_name", "block")


def read_lines(
    spark: SparkSession, path: str, line_end: str | None = None
) -> DataFrame:
    """Read files under ``path`` as ``file_name, block, position, line_text``. Positions are consecutive per block."""
    return spark.read.text(path, lineSep=line_end, recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("line_text"),
    )


def _validate_quoting(lines: DataFrame, record: Column, layouts: DataFrame) -> None:
    """Raise ``ValueError`` on a misplaced or unclosed quote or an oversized record, without shuffling any text."""
    misquoted = find_misquoted_blocks(lines, record).join(layouts, "block_id")
    unclosed = (
        layouts.groupBy("file_name")
        .agg(F.sum("quotes").alias("quotes"))
        .filter("quotes % 2 = 1")
    )
    if (
        invalid_file := misquoted.select("file_name")
        .union(unclosed.select("file_name"))
        .orderBy("file_name")
        .first()
    ):
        file_lines = lines.filter(F.col("file_name") == invalid_file.file_name)
        numbered = file_lines.select(
            "file_name",
            F.expr("position + line_offset AS line_no"),
            record.alias("line_text"),
        )
        error = find_quote_faults(numbered).first()
        raise ValueError(
            f"Malformed record from line {error.record_line_no} of {error.file_name}: "
            f"{error.fault} quote in line {error.fault_line_no} at position {error.fault_position}"
        )
    quoted_blocks = layouts.filter("quotes_before % 2 = 1 AND quotes = 0").groupBy(
        "file_name", "quotes_before"
    )
    spans = quoted_blocks.agg(
        F.sum("bytes").alias("bytes"), F.min("block").alias("block")
    )
    if oversized := spans.filter(F.col("bytes") > MAX_RECORD_BYTES).first():
        raise ValueError(
            f"The record at byte {oversized.block} of {oversized.file_name} is over {oversized.bytes} bytes long"
        )


def _reassemble_records(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Reassemble records within each block, then merge the fragments (at most two per block) that span blocks."""
    parts = with_group_values(
        build_record_parts(lines),
        layouts.select("block_id", *_BLOCK, "quotes_before"),
        ["block_id"],
    )
    parts = parts.withColumn("is_header", F.expr("block = 0 AND part_no = 0"))
    starts_record = F.expr("part_no > 0 OR quotes_before % 2 = 0")
    is_complete = starts_record & F.col("ends_record")

    record_no = F.count_if(starts_record).over(
        Window.partitionBy("file_name").orderBy("block", "part_no")
    )
    fragments = (
        parts.filter(~is_complete)
        .withColumn("record_no", record_no)
        .groupBy("file_name", "record_no")
    )
    text = F.array_join(
        F.sort_array(F.collect_list(F.struct("block", "line_text")))["line_text"], "\n"
    )
    merged_df = fragments.agg(
        F.bool_or("is_header").alias("is_header"), text.alias("line_text")
    ).drop("record_no")
    return parts.filter(is_complete).select(*merged_df.columns).union(merged_df)


def _parse_records(
    records_df: DataFrame, record: Column, schema: StructType
) -> DataFrame:
    """Split, unquote and cast fields. Each step reuses the previous result, so barriers prevent plan bloat."""
    source_cols = ("file_name", "line_text")

    def raise_parse_error(message: str) -> Column:
        return F.raise_error(
            F.format_string(f"{message} in %s at: %.200s", *source_cols)
        )

    def cast_field(field: StructField) -> Column:
        raw = F.col("written")[field.name]
        typed = F.coalesce(
            parse_lossless(raw, field.dataType),
            raise_parse_error(f"Malformed or too precise {field.name}"),
        )
        return F.when(raw.isNotNull(), typed).alias(field.name)

    split_df = records_df.select(
        "*", optimization_barrier(split_record(record).alias("fields"))
    )
    texts = F.struct(
        *[
            field_text(F.get("fields", f"{name}_at")).alias(name)
            for name in schema.names
        ]
    )
    validated = F.when(F.array_size("fields") == F.col("field_count"), texts).otherwise(
        raise_parse_error("Malformed record")
    )
    return split_df.select(
        *source_cols, optimization_barrier(validated.alias("written"))
    ).select(optimization_barrier(*map(cast_field, schema)))


def read_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the columns in ``schema``, matched by name against each file's header. Other columns are dropped.

    Records end in LF or CRLF, and blank lines between them are skipped. Empty fields become null, even if quoted; all
    other text is preserved. A missing column, a malformed record or a value that would be rounded fails the read.
    Quoting errors are raised eagerly and report the file, line and position.
    """
    text = F.col("line_text")
    record = F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(
        text
    )
    lines = read_lines(spark, path, "\n").withColumn("quotes", has_odd_quotes(text))
    blocks, metrics = materialize_with_metrics(
        lines.groupBy(*_BLOCK).agg(
            F.sum("quotes").alias("quotes"),
            F.count("*").alias("lines"),
            F.max("position").alias("last_position"),
            F.sum(F.octet_length(text)).alias("bytes"),
            F.bool_and(is_complete_record(record)).alias("is_plain"),
            F.min(
                F.when(
                    F.col("block") == 0, F.struct("position", record.alias("record"))
                )
            ).alias("header"),
        ),
        blocks=F.count("*"),
        plain=F.count_if("is_plain"),
    )

    cumulative_window = Window.partitionBy("file_name").orderBy("block")
    layouts = blocks.withColumn(
        "header", F.min("header").over(cumulative_window)
    ).select(
        *_BLOCK,
        "quotes",
        "bytes",
        F.col("last_position").alias("block_id"),
        (F.sum("quotes").over(cumulative_window) - F.col("quotes")).alias(
            "quotes_before"
        ),
        (F.sum("lines").over(cumulative_window) - F.col("last_position")).alias(
            "line_offset"
        ),
        F.col("header.position").alias("header_position"),
        *header_layout(F.col("header.record"), schema.names),
    )
    is_header = (F.col("block") == 0) & (F.col("position") == F.col("header_position"))
    lines = with_group_values(
        lines, layouts.drop("quotes", "bytes"), _BLOCK
    ).withColumn("is_header", is_header)
    if metrics["plain"] < metrics["blocks"]:
        if metrics["blocks"] > BROADCAST_ROWS:
            # Above the broadcast threshold, layouts use a shuffle join, which does not preserve line order.
            lines = lines.repartition("block_id").sortWithinPartitions(
                "block_id", "position"
            )
        _validate_quoting(lines, record, layouts)
        file_layouts = layouts.filter("block = 0").drop("block")
        lines = with_group_values(
            _reassemble_records(lines, layouts), file_layouts, ["file_name"]
        )
    if invalid_header := layouts.filter(F.col("field_count").isNull()).first():
        raise ValueError(
            f"The header of {invalid_header.file_name} must name each of {schema.names} once"
        )
    return _parse_records(
        lines.filter(~F.col("is_header") & (record != "")), record, schema
    )
