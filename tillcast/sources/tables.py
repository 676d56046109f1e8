"""Input table schemas and readers.

A data directory stores each table as ``<name>.parquet`` or ``<name>.csv`` (with header), as a file or a directory.
"""

from __future__ import annotations

import threading
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tillcast import workspace
from tillcast.sources.csv_records import read_records


def _extend_schema(*base_fields: StructField, **columns: DataType) -> StructType:
    return StructType(
        [
            *base_fields,
            *[StructField(name, data_type) for name, data_type in columns.items()],
        ]
    )


TRANSACTION_SCHEMA = _extend_schema(
    customer_id=LongType(),
    order_id=StringType(),
    order_date=TimestampNTZType(),
    quantity=LongType(),
    price=DecimalType(18, 2),
    total=DecimalType(18, 2),
)
DESCRIBED_SCHEMA = _extend_schema(*TRANSACTION_SCHEMA, description=StringType())
ROSTER_SCHEMA = _extend_schema(customer_id=LongType())
SCORE_SCHEMA = _extend_schema(customer_id=LongType(), probability=DoubleType())
_PREDICTED = _extend_schema(customer_id=LongType(), target_month=StringType())


@dataclass(frozen=True)
class Table:
    """An input table definition. ``csv_schema`` lists the required CSV columns when they are a subset of ``schema``."""

    name: str
    schema: StructType
    csv_schema: StructType | None = None

    def path(self, spark: SparkSession, data_dir: str) -> str:
        """Return the table's path in ``data_dir``, preferring Parquet over CSV if both exist."""
        for extension in ("parquet", "csv"):
            path = f"{data_dir}/{self.name}.{extension}"
            if workspace.exists(spark, path):
                return path
        raise FileNotFoundError(
            f"{data_dir} holds neither {self.name}.parquet nor {self.name}.csv"
        )

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from ``data_dir`` using its declared schema."""
        path = self.path(spark, data_dir)
        if path.endswith(".csv"):
            return read_records(spark, path, self.csv_schema or self.schema)
        return spark.read.schema(self.schema).parquet(path)

    def read_stream(
        self, spark: SparkSession, inbox: str, **options: str | int
    ) -> DataFrame:
        """Return a streaming DataFrame over the Parquet files that arrive in ``inbox``."""
        return spark.readStream.schema(self.schema).options(**options).parquet(inbox)


class DataFolder:
    """A thread-safe table cache for a data directory shared by several jobs. CSV tables are parsed only once."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark, self._data_dir = spark, data_dir
        self._opened: dict[str, DataFrame] = {}
        self._opening = threading.Lock()

    def read(self, table: Table) -> DataFrame:
        """Return the table as of its first read."""
        with self._opening:
            if table.name not in self._opened:
                df = table.read(self._spark, self._data_dir)
                is_csv = table.path(self._spark, self._data_dir).endswith(".csv")
                self._opened[table.name] = workspace.materialize(df) if is_csv else df
            return self._opened[table.name]


ORDER_LINES = Table(
    "order_lines",
    _extend_schema(*DESCRIBED_SCHEMA, loaded_at=TimestampNTZType()),
    csv_schema=TRANSACTION_SCHEMA,
)
ORDER_CSV_LINES = Table(
    "order_csv_lines",
    _extend_schema(file_name=StringType(), line_no=LongType(), line_text=StringType()),
)
FULL_ROSTER = Table("full_roster", ROSTER_SCHEMA)
RECENT_ROSTER = Table("recent_roster", ROSTER_SCHEMA)
SAVED_SCORES = Table(
    "saved_scores",
    _extend_schema(
        *_PREDICTED,
        model_name=StringType(),
        probability=DoubleType(),
        saved_at=TimestampNTZType(),
    ),
)
FOLD_SCORES = Table(
    "fold_scores",
    _extend_schema(
        *_PREDICTED,
        model_name=StringType(),
        variant_no=IntegerType(),
        fold_no=IntegerType(),
        row_role=StringType(),
        probability=DoubleType(),
    ),
)
EPOCH_SCORES = Table(
    "epoch_scores",
    _extend_schema(
        *_PREDICTED,
        fold_no=IntegerType(),
        epoch_no=IntegerType(),
        row_role=StringType(),
        probability=DoubleType(),
    ),
)
