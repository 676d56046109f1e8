"""Column expressions to find and replace text spans. Offsets are zero-based code points, and ends are exclusive."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark scans from the start of a string to find an offset, so text that is sliced repeatedly is split into chunks first.
_CHUNK_SIZE = 256


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it for every element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan. The stride doubles on each pass, so long arrays take O(n log n) steps."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(
                combine(F.get(acc, i - stride), x)
            ),
        )

    def scan(array: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int")),
            array,
            scan_step,
        )

    return bind_once(values, scan)


def find(text: Column, pattern: str, map_match: Callable[..., Column]) -> Column:
    """Return ``map_match(match, start, end)`` for each leftmost non-overlapping match, dropping null results."""

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_results(ends: Column) -> Column:
            return F.transform(
                matches,
                lambda match, i: map_match(match, ends[i] - F.length(match), ends[i]),
            )

        end_deltas = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return bind_once(running(end_deltas, lambda acc, x: acc + x), build_results)

    def split_and_locate(matches: Column) -> Column:
        return bind_once(
            F.when(F.size(matches) > 0, F.split(text, pattern)),
            lambda gaps: locate_matches(matches, gaps),
        )

    return F.filter(
        bind_once(F.regexp_extract_all(text, F.lit(pattern), 0), split_and_locate),
        lambda x: x.isNotNull(),
    )


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span with its ``replacement``. Spans must be sorted by ``start``; overlapping spans are merged and
    use the first span's replacement.
    """

    def rebuild_text(chunks: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            first_chunk, last_chunk = (
                (offset / _CHUNK_SIZE).cast("int") for offset in (start, end)
            )
            joined_chunks = F.array_join(
                F.slice(chunks, first_chunk + 1, last_chunk - first_chunk + 1), ""
            )
            return joined_chunks.substr(start % _CHUNK_SIZE + 1, end - start)

        def build_segment(span: Column, i: Column) -> Column:
            segment = F.concat(
                slice_text(max_ends[i], span["start"]), span["replacement"]
            )
            return F.when(span["start"] >= max_ends[i], segment)

        return F.concat(
            F.array_join(F.transform(spans, build_segment), ""),
            slice_text(F.element_at(max_ends, -1), F.length(text)),
        )

    def chunk_and_replace(max_ends: Column) -> Column:
        return bind_once(
            F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK_SIZE}}}"), 0),
            lambda x: rebuild_text(x, max_ends),
        )

    max_ends = running(F.array_prepend(spans["end"], 0), F.greatest)
    return F.when(F.size(spans) > 0, bind_once(max_ends, chunk_and_replace)).otherwise(
        text
    )
