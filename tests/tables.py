"""Small input tables for tests. All customers, orders and malformed lines are synthetic."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillcast.functions.months import month_range
from tillcast.sources import tables as declared

TABLES = {
    table.name: table
    for table in vars(declared).values()
    if isinstance(table, declared.Table)
}

NAN = float("nan")


def make_arrow_table(table_name, rows):
    """Build an Arrow table from rows given in the schema's column order."""
    schema = TABLES[table_name].schema
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def make_dataframe(spark, table_name, rows):
    """Build a DataFrame from rows using the named input table's schema."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLES[table_name].schema
    )


def write_tables(data_dir, **rows):
    """Write all input tables as Parquet and return the directory path. Tables not specified are written empty."""
    data_dir.mkdir(exist_ok=True)
    for table_name in TABLES:
        pq.write_table(
            make_arrow_table(table_name, rows.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def line(
    customer_id,
    order_id,
    order_date,
    total,
    quantity=1,
    price=None,
    loaded=None,
    description="mug",
):
    """Build an order line. By default, the quantity is 1 and the load time equals the order date."""
    order_date, loaded = (
        datetime.fromisoformat(value) if isinstance(value, str) else value
        for value in (order_date, loaded)
    )
    price = total if price is None else price
    total, price = (
        None if value is None else Decimal(str(value)) for value in (total, price)
    )
    return (
        customer_id,
        order_id,
        order_date,
        quantity,
        price,
        total,
        description,
        loaded or order_date,
    )


# Covers both boundaries of the 2011 window, spend of exactly 300, a lapsed customer (2), a net refund (4), a
# multi-line order (5) and a customer first seen in the target month (8).
EIGHT_CUSTOMERS = [
    line(1, "a1", "2009-12-05 10:00", 400, 4, 100),
    line(2, "b1", "2010-03-10 09:00", 50, 1, 50),
    line(1, "a2", "2010-12-01 00:00", 350, 7, 50),
    line(3, "c1", "2010-12-15 12:00", 300, 3, 100),
    line(4, "d1", "2011-01-31 08:00", 500, 5, 100),
    line(4, "d2", "2011-02-01 08:00", -600, -6, 100),
    line(5, "e1", "2011-06-10 11:00", 10, 1, 10),
    line(5, "e1", "2011-06-10 11:00", 20, 2, 10),
    line(5, "e1", "2011-06-10 11:00", 100, 10, 10),
    line(6, "f1", "2011-10-20 15:00", 80, 2, 40),
    line(6, "f2", "2011-11-05 15:00", 300, 3, 100),
    line(7, "g1", "2011-11-15 00:00", 900, 9, 100),
    line(1, "a3", "2011-11-30 10:00", 301, 1, 301),
    line(3, "c2", "2011-12-01 00:00", 400, 4, 100),
    line(8, "h1", "2011-12-02 09:00", 1000, 10, 100),
]

_HEADER = "customer_id,order_id,order_date,quantity,price,total"

# Valid and deliberately malformed CSV lines, each with its expected rejection reason and column, if any.
CSV_CASES = [
    ("1,A,2011-01-02 03:04:05,2,1.5,3.00", None, None),
    ('"1","A,""x""","2011-01-02 03:04:05","","",""', None, None),
    ("-007, é☃ ,2012-02-29 23:59:59,-0,9999999999999999.99,-1", None, None),
    ('1,"' + 'long "" text, ' * 5000 + '",2011-10-16 00:30:00,1,1,1', None, None),
    ("1,A\\,1582-10-10 00:00:00,1,1,1", None, None),
    ("", "shape", None),
    ("1,A,2011-01-02 03:04:05,2,1.5", "shape", None),
    ("1,A,2011-01-02 03:04:05,2,1.5,3,", "shape", None),
    ('1,"A,2011-01-02 03:04:05,2,1.5,3', "shape", None),
    ('1,A"B,2011-01-02 03:04:05,2,1.5,3', "shape", None),
    ('1,"A" ,2011-01-02 03:04:05,2,1.5,3', "shape", None),
    (_HEADER, "value", "customer_id"),
    (" 1,A,2011-01-02 03:04:05,2,1.5,3", "value", "customer_id"),
    ("١,A,2011-01-02 03:04:05,2,1.5,3", "value", "customer_id"),
    ("1234567890123456789,A,2011-01-02 03:04:05,2,1.5,3", "value", "customer_id"),
    ("1,A,2011-02-29 03:04:05,2,1.5,3", "value", "order_date"),
    ("1,A,2011-01-02 24:00:00,2,1.5,3", "value", "order_date"),
    ("1,A,2011-01-02 23:59:60,2,1.5,3", "value", "order_date"),
    ("1,A,0000-01-02 03:04:05,2,1.5,3", "value", "order_date"),
    ("1,A,2011-01-02,2,1.5,3", "value", "order_date"),
    (",A,2011-01-02 03:04:05,+2,1.5,3", "value", "quantity"),
    ("1,A,2011-01-02 03:04:05,2,1.505,3", "value", "price"),
    ("1,A,2011-01-02 03:04:05,2,1.5,3.", "value", "total"),
    ("1,A,2011-01-02 03:04:05,2,1.5,3\r", "value", "total"),
    ('"",A,,2,1.5,3', "missing", "customer_id"),
    ("1,A,,2,1.5,3", "missing", "order_date"),
]


def _make_csv_lines():
    valid_line = CSV_CASES[0][0]
    files = {
        "cases.csv": [_HEADER, *[text for text, _, _ in CSV_CASES]],
        "other order/=%.csv": [
            'note,"total",price,quantity,order_date,order_id,customer_id,note',
            "x,3,1.5,2,2011-01-02 03:04:05,A,1,y",
            '"two\nlines",3,1.5,2,2011-01-02 03:04:05,A,2,y',
            "x,3,1.5,2,2011-01-02 03:04:05,A,1,y",
        ],
        "column twice.csv": [f"{_HEADER},total", f"{valid_line},3"],
        "column missing.csv": [_HEADER.replace("total", "amount"), valid_line],
        "bad quoting.csv": [f'{_HEADER},"note', f"{valid_line},x"],
        "header only.csv": [_HEADER],
    }
    rows = [
        (name, line_no, text)
        for name, texts in files.items()
        for line_no, text in enumerate(texts, start=1)
    ]
    return [*rows, ("no header.csv", 2, valid_line), ("cases.csv", 1000, valid_line)]


def _make_edge_case_lines(rng, customers):
    months = [
        datetime.fromisoformat(f"{month}-01")
        for month in month_range("2009-10", "2012-01")
    ]
    offsets = [
        timedelta(0),
        timedelta(microseconds=-1),
        timedelta(days=15, minutes=30),
        timedelta(days=9, hours=14),
    ]
    delays = [
        timedelta(hours=hours) for hours in (2, 2, 2, 24, 168, 169, 24 * 38, 24 * 130)
    ]
    order_ids = [
        None,
        "",
        " ",
        "a-1",
        "A-1 ",
        "A‑1",
        "\tA-1",
        "ß",
        "SS",
        "x" * 400,
        *[f"o{n}" for n in range(40)],
    ]
    totals = [
        None,
        0,
        300,
        "300.01",
        150,
        150,
        -150,
        "0.10",
        "0.20",
        75,
        420,
        -500,
        "98765.43",
    ]
    lines = []
    for i in range(900):
        customer = customers[0] if i % 3 == 0 else rng.choice([None, *customers])
        event_time = rng.choice(months[(customer or 0) % 23 :]) + rng.choice(offsets)
        quantity = rng.choice([None, 1, 1, 2, -1, 10**12])
        price = rng.choice([None, None, 0, 75])
        description = rng.choice([None, "", "mug", "é" * 3000 + "a", "é" * 3000 + "b"])
        order_date = None if i % 41 == 0 else event_time
        loaded_at = event_time + rng.choice(delays)
        lines.append(
            line(
                customer,
                rng.choice(order_ids),
                order_date,
                rng.choice(totals),
                quantity,
                price,
                loaded_at,
                description,
            )
        )
    redelivered_lines = [
        (*row[:-1], row[-1] + timedelta(days=3)) for row in rng.sample(lines, 20)
    ]
    single_order_lines = [
        line(200 + n, f"s{n}", months[2 * n + 1], rng.choice([40, -40, 300]))
        for n in range(13)
    ]
    sparse_lines = [
        *[line(300, None, month, 500) for month in months[5::7]],
        *[line(301, "n", month, None, None) for month in months[3::9]],
        *[line(302, "r", month, -20, -1, 20) for month in months[1::14]],
        *[line(303, "k", "2011-03-03", total) for total in ("0.10", "0.20", "0.30")],
    ]
    return [
        *lines,
        *rng.sample(lines, 20),
        *redelivered_lines,
        *single_order_lines,
        *sparse_lines,
    ]


def make_edge_case_tables():
    """Build tables with nulls, duplicates, ties, month boundaries, extreme IDs, invalid scores and key skew.

    One customer accounts for a third of all order lines.
    """
    rng = random.Random(7)
    customers = [0, -5, 2**63 - 1, 2**63 - 2, -(2**63), *range(10, 70)]
    scores = [
        None,
        NAN,
        -0.1,
        1.5,
        0.0,
        1.0,
        0.5,
        0.5,
        0.25,
        0.3,
        0.7,
        0.81,
        1e-300,
        0.123456789012345,
    ]
    models = ["month_ahead", "year_over_year", "network", "Network", "étude"]
    months = ["2011-10", "2011-11", "2011-11", "2011-11", "2030-01", "soon"]
    save_times = [datetime(2011, month, 1) for month in (9, 11, 12)]
    saved_scores = [
        tuple(map(rng.choice, (customers + [999], months, models, scores, save_times)))
        for _ in range(900)
    ]
    saved_scores += [
        (10, "2011-10", "constant", 0.5, save_times[0]),
        (11, "2011-10", "constant", 0.5, save_times[0]),
    ]
    saved_scores += [
        (5000, "2011-10", "apart", 0.2, save_times[0]),
        (10, "2011-10", "unusable", NAN, save_times[0]),
    ]
    fold_scores = [
        (
            customer,
            "2011-10",
            model,
            variant,
            fold,
            role,
            rng.choice(scores) if customer % 2 else rng.random(),
        )
        for customer in customers[:25]
        for model in models[:2]
        for variant in (1, 2)
        for fold in range(1 + (customer % 5 == 0), 12)
        for role in ("score", "valid", "Valid")
        if role == "score" or (customer + variant) % 4 == fold
    ]
    epoch_scores = [
        (
            customer,
            "2011-10",
            fold,
            epoch,
            role,
            rng.choice(scores) if fold < 3 else customer % 7 / 7,
        )
        for fold, n_epochs in ((1, 170), (2, 20), (3, 60))
        for epoch in range(n_epochs)
        for customer in customers[: 1 if epoch % 9 == 4 else 30]
        for role in (("valid", "train") if epoch % 10 == 0 else ("valid",))
    ]
    return {
        "order_lines": _make_edge_case_lines(rng, customers),
        "order_csv_lines": _make_csv_lines(),
        "full_roster": [
            (customer,) for customer in [*customers[:-6], 300, 301, 777, 778]
        ],
        "recent_roster": [(customer,) for customer in [*customers[::2], 301, 778, 779]],
        "saved_scores": saved_scores + rng.sample(saved_scores, 40),
        "fold_scores": fold_scores + rng.sample(fold_scores, 40),
        "epoch_scores": epoch_scores + rng.sample(epoch_scores, 400),
    }


def make_predictable_tables():
    """Build tables for 240 customers. Every third is a high spender and every tenth has been inactive since 2010."""
    rng = random.Random(11)
    lines = [
        line(
            customer,
            None if customer % 50 == 1 else f"{customer}/{month}",
            f"{month}-{rng.randint(10, 28)}",
            rng.randint(280, 900) if customer % 3 == 0 else rng.randint(5, 310),
        )
        for customer in range(1, 241)
        for month in month_range(
            "2009-12", "2010-10" if customer % 10 == 0 else "2011-12"
        )
        if rng.random() < 0.9
    ]
    return {
        "order_lines": [*lines, line(500, "new", "2011-12-05", 900)],
        "full_roster": [(customer,) for customer in [*range(2, 241), 500, 501]],
        "recent_roster": [(customer,) for customer in [*range(4, 241), 600]],
    }
