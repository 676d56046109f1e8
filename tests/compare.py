"""Helpers for comparing Spark results against DuckDB SQL and brute-force Python references."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa


def run_sql(sql, data_dir):
    """Run ``sql`` on the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def _values_equal(left, right):
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _sorted_rows(table):
    """Sort rows by the non-float columns first, so that rounding errors do not affect the order."""
    float_cols = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [
        field.name
        for field in table.schema
        if field.name not in float_cols and not pa.types.is_list(field.type)
    ]
    return sorted(
        table.to_pylist(),
        key=lambda row: [
            (row[name] is None, row[name]) for name in exact_cols + float_cols
        ],
    )


def _column_types(table):
    return [
        (
            f.name,
            f"list<{f.type.value_type}>" if pa.types.is_list(f.type) else str(f.type),
        )
        for f in table.schema
    ]


def assert_tables_equal(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order."""
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for left, right in zip(_sorted_rows(actual), _sorted_rows(expected)):
        mismatches = {
            name: (left[name], right[name])
            for name in left
            if not _values_equal(left[name], right[name])
        }
        assert not mismatches, f"{mismatches} in {right}"


def assert_matches_sql(df, sql, data_dir):
    """Assert that a DataFrame equals the result of running ``sql`` on the tables in ``data_dir``."""
    assert_tables_equal(df.toArrow(), run_sql(sql, data_dir))


def pairwise_auc(labels, scores):
    """Compute ROC AUC by brute force, as the fraction of correctly ranked positive-negative pairs."""
    positives = [score for label, score in zip(labels, scores) if label]
    negatives = [score for label, score in zip(labels, scores) if not label]
    if not positives or not negatives:
        return None
    return sum((p > n) + (p == n) / 2 for p in positives for n in negatives) / (
        len(positives) * len(negatives)
    )


def rank_auc(labels, scores):
    """Compute ROC AUC from ranks, for large pandas Series with boolean labels."""
    n_pos = labels.sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (len(labels) - n_pos)
    )


def collect_by_key(df, key, *columns):
    """Collect a DataFrame into a dict by ``key``. Values are scalars for one column and tuples for several."""
    return {
        row[key]: (
            row[columns[0]] if len(columns) == 1 else tuple(row[c] for c in columns)
        )
        for row in df.collect()
    }
