"""Find the first quoting error in each CSV file without reassembling multiline records.

Up to a file's first error, a line starts inside a quoted field if and only if an odd number of quotes precedes it. Each
block of lines is therefore checked for both initial states, outside and inside quotes, and cumulative quote counts
select the correct result. Only block summaries are combined, so a misplaced quote cannot pull the rest of its file
into a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.amounts import fill_zero, integer_divide

STRAY = "stray"
TRAILING = "trailing"
UNCLOSED = "unclosed"

BLOCK_LINES = 50_000

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_OPEN_FIELD = '"(?:[^"]++|"")*+'
_FIELD = f'(?:{_OPEN_FIELD}"|[^",]*+)'

_SIDES = ("outside", "inside")


def has_odd_quotes(text: Column) -> Column:
    """Return 1 if the line has an odd number of quotes, which toggles the quote state, and 0 otherwise."""
    return (F.octet_length(text) - F.octet_length(F.replace(text, F.lit('"')))) % 2


def is_complete_record(text: Column) -> Column:
    """Check whether the line is a complete, correctly quoted record."""
    return ~text.contains('"') | text.rlike(rf"\A(?:{_FIELD},)*+{_FIELD}\z")


def is_well_quoted(text: Column, starts_in_quotes: bool) -> Column:
    """Check that the line has no misplaced quotes, given its initial quote state. The last field may be unclosed."""
    normalized = F.concat(F.lit('"'), text) if starts_in_quotes else text
    return ~text.contains('"') | normalized.rlike(
        rf"\A(?:{_FIELD},)*+(?:{_FIELD}|{_OPEN_FIELD})\z"
    )


def _with_quote_fault(lines: DataFrame, state: str) -> DataFrame:
    """Add the ``position`` and ``fault`` of a misplaced or unclosed quote, assuming each line starts in ``state``."""
    quote_prefix = '"' * _SIDES.index(state)
    text = F.when(
        F.col("line_text").contains('"'), F.concat(F.lit(quote_prefix), "line_text")
    )
    remainder_df = lines.withColumn(
        "rest", F.regexp_replace(text, rf"\A(?:{_FIELD},)*+", "")
    )
    valid_len = F.length(F.regexp_extract("rest", rf'\A(?:{_OPEN_FIELD}|[^"]*+)', 0))
    unparsed_len = F.col("unread")
    is_quoted = F.col("rest").startswith('"')

    def build_fault(offset_from_end: Column, fault_type: str) -> Column:
        position = (F.length("line_text") - offset_from_end + 1).cast("bigint")
        return F.when(
            position > 0,
            F.struct(position.alias("position"), F.lit(fault_type).alias("fault")),
        )

    fault = (
        F.when(~is_quoted & (unparsed_len > 0), build_fault(unparsed_len, STRAY))
        .when(is_quoted & (unparsed_len > 1), build_fault(unparsed_len, TRAILING))
        .when(is_quoted & (unparsed_len == 0), build_fault(F.length("rest"), UNCLOSED))
    )
    return (
        remainder_df.withColumn("unread", F.length("rest") - valid_len)
        .withColumn(state, fault)
        .drop("rest", "unread")
    )


def _summarize_blocks(lines: DataFrame) -> DataFrame:
    """Return each block's line count, count of lines with odd quote parity, and a summary per initial quote state.

    A summary holds the number of ``records`` starting in the block, the ``start`` line of the last one, the first
    ``misplaced`` quote and the last quote left ``open`` at the end of a line. Both quote entries include the running
    ``records`` and ``start`` values at their line.
    """
    scanned_df = _with_quote_fault(
        _with_quote_fault(lines, _SIDES[0]), _SIDES[1]
    ).select(
        "file_name",
        integer_divide(F.col("line_no"), F.lit(BLOCK_LINES)).alias("block"),
        "line_no",
        has_odd_quotes(F.col("line_text")).alias("odd"),
        *_SIDES,
    )
    window = (
        Window.partitionBy("file_name", "block")
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    scanned_df = scanned_df.withColumn(
        "flipped", (F.sum("odd").over(window) - F.col("odd")) % 2
    )
    summaries = []
    for parity, state in enumerate(_SIDES):
        is_start = F.col("flipped") == parity
        fault = F.when(is_start, F.col("outside")).otherwise(F.col("inside"))
        n_records = F.count_if(is_start).over(window)
        start = F.max(F.when(is_start, F.col("line_no"))).over(window)
        location = F.struct(
            "line_no",
            fault.alias("quote"),
            n_records.alias("records"),
            start.alias("start"),
        )
        scanned_df = scanned_df.withColumn(f"if_{state}", location)
        line = F.col(f"if_{state}")
        summary = F.struct(
            F.max(line["records"]).alias("records"),
            F.max(line["start"]).alias("start"),
            F.min(F.when(line["quote"]["fault"] != UNCLOSED, line)).alias("misplaced"),
            F.max(F.when(line["quote"]["fault"] == UNCLOSED, line)).alias("open"),
        )
        summaries.append(summary.alias(state))
    return scanned_df.groupBy("file_name", "block").agg(
        F.count("*").alias("lines"), F.sum("odd").alias("odd"), *summaries
    )


def find_quote_faults(lines: DataFrame) -> DataFrame:
    """Return each file's ``line_count``, first ``fault`` (if any) and number of ``good_records`` before that fault.

    ``lines`` has one row per ``file_name`` and ``line_no``. A fault is a *stray* quote inside an unquoted field, a
    closing quote with *trailing* text, or an *unclosed* opening quote. ``fault_line_no`` and ``fault_position``
    (1-based, in code points) locate the quote, and ``record_line_no`` is the first line of its record.
    Headers and empty lines count as records. Fields are neither counted nor parsed.
    """
    prior_blocks = (
        Window.partitionBy("file_name")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summary = F.when(
        F.sum("odd").over(prior_blocks) % 2 == 1, F.col("inside")
    ).otherwise(F.col("outside"))
    blocks = _summarize_blocks(lines).withColumn("own", summary)

    def locate_in_file(line: Column) -> Column:
        location = F.struct(
            line["line_no"].alias("fault_line_no"),
            line["quote"]["position"].alias("fault_position"),
            line["quote"]["fault"].alias("fault"),
            F.coalesce(line["start"], F.max("own.start").over(prior_blocks)).alias(
                "record_line_no"
            ),
            (
                fill_zero(F.sum("own.records").over(prior_blocks)) + line["records"] - 1
            ).alias("good_records"),
        )
        return F.when(line.isNotNull(), location)

    block_faults = blocks.withColumns(
        {name: locate_in_file(F.col("own")[name]) for name in ("misplaced", "open")}
    )
    file_summaries = block_faults.groupBy("file_name").agg(
        F.sum("lines").alias("line_count"),
        F.sum("own.records").alias("records"),
        F.coalesce(
            F.min("misplaced"), F.when(F.sum("odd") % 2 == 1, F.max("open"))
        ).alias("first"),
    )
    fault_cols = [
        f"first.{name}"
        for name in ("fault", "record_line_no", "fault_line_no", "fault_position")
    ]
    good_records = F.coalesce("first.good_records", "records").alias("good_records")
    return file_summaries.select("file_name", "line_count", good_records, *fault_cols)
