"""Small e-commerce test datasets. All rows are synthetic, including the malformed text."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderloom import schemas

STATUSES = ["delivered"] * 6 + [
    "shipped",
    "canceled",
    "unavailable",
    "CANCELED",
    "canceled ",
    None,
]
STATES = ["VQ"] * 5 + ["VQ ", "vq", "", None, *(f"{letter}X" for letter in "ABCDEFGHI")]
CITIES = [
    "Vila Zorém",
    "Vila Zorém",
    "VILA  ZOREM",
    "vila-zore\u0301m",
    "d'ixá 9de",
    ' "quoted", back\\slash\nnew line ',
    "--",
    "😀 açu",
    "NA",
    None,
]
CATEGORIES = [
    "board_games",
    "Board_games",
    "unknown",
    "",
    None,
    *(f"kind_{n}" for n in range(8)),
]
PAYMENT_TYPES = ["credit_card"] * 3 + ["boleto", "voucher", "VOUCHER", "", None]
EDGE_CASE_AMOUNTS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -25.0,
    1.005,
    -0.125,
    0.004,
    9000.0,
]
EDGE_CASE_TIME_STRINGS = [
    None,
    "",
    "NULL",
    "pending",
    "2023-02-30",
    "2023-03-12 02:30:00",
    "2023-11-05T01:30:00.5",
    "2023-01-01 24:00:00",
    "2023-01-01 10:00:60",
    "2023-01-01 10:00",
    "2023-01-01 10:00:00.1234",
    "2023-01-01 10:00:00Z",
    " 2023-01-01",
    "2023-01-01\n",
    "2023-1-1",
    "0000-01-01",
    "01/02/2023",
]
EDGE_CASE_TIMES = [
    None,
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 11, 20, 12),
    datetime(2023, 11, 20, 11, 59, 59, 999_999),
    datetime(2023, 12, 4, 12),
]
EDGE_CASE_JSON_LINES = [
    *(
        None,
        "",
        " ",
        "null",
        "[]",
        '"text"',
        "1e999",
        "{}",
        '{"_id": null}',
        '{"_ID": "cased"}',
    ),
    *(
        '{"_id": "cut"',
        '{"_id": "a"} x',
        '{"_id": "a"}{}',
        '{"_id": "a"},{}',
        '{"_id": "a"},1]',
    ),
    *(
        "{'_id': 'a'}",
        '{"_id": "a",}',
        '{"_id": "a", "x": NaN}',
        '{"_id": "a", "x": 01}',
    ),
    *(
        '{"_id": "tab\t"}',
        '\ufeff{"_id": "a"}',
        r'{"_id": "a", "x": [{"y": 1, "\u0079": 2}]}',
    ),
    *('{"_id": 7}', '{"_id": "a", "order": []}', '{"_id": "a", "items": {}}'),
    *('{"_id": "a", "items": [1]}', '{"_id": "a", "order": {"approved_at": 20230101}}'),
    *(
        '{"_id": "n%d", "customer": {"zip_code_prefix": %s}}' % case
        for case in enumerate(
            ["2.0", "2.5", "1e2", '"2"', "true", "-2147483648", "2147483648"]
        )
    ),
    *(
        '{"_id": "m%d", "items": [null, {"price": %s}, {}]}' % case
        for case in enumerate(["3", "0.1", "1e999", '"3"', "false", "[3]"])
    ),
    *(
        '{"_id": "t%d", "order": {"status": "NA", "approved_at": "2023-03-12%s"}}'
        % case
        for case in enumerate(
            ["", "T02:30:00.123456", " 02:30:00.1234567", "T02:30:00Z"]
        )
    ),
    *(
        '{"_id": "o100"}',
        '{"_id": "o100"}',
        '{"_id": "é "}',
        r' {"\u005fid": "\u00e9 "} ',
    ),
    '{"_id": "", "a.b": {"": []}, "a": {"b": {}}, "deep": %s}'
    % ("[" * 200 + "true" + "]" * 200),
]


def arrow_table(schema: StructType, rows: list[tuple]) -> pa.Table:
    """Convert rows of nested tuples to an Arrow table with the given Spark schema."""
    row_type = pa.struct(list(to_arrow_schema(schema)))
    return pa.Table.from_struct_array(pa.array(rows, row_type))


def frame(
    spark: SparkSession, schema: StructType | str, rows: list[tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    for name, rows in tables.items():
        pq.write_table(
            arrow_table(schemas.TABLES[name], rows), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def make_document(
    _id: str | None,
    purchased_at: datetime | None = datetime(2023, 1, 15),
    status: str | None = "delivered",
    person: str | None = "u1",
    state: str | None = "VQ",
    items: list[tuple] = (),
    payments: list[tuple] = (),
) -> tuple:
    """Build an order document, using defaults for unspecified fields."""
    customer = (person, person, 1000, "Vila", state)
    return (
        _id,
        (status, purchased_at, None, None, None),
        customer,
        list(items),
        list(payments),
    )


def make_dirty_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate all eight tables with dirty data and key skew (a third of rows use a hot key)."""
    rng = random.Random(seed)

    def make_skewed_key(prefix: str, cardinality: int) -> str | None:
        if rng.random() < 0.08:
            return rng.choice([None, "", "NA", "nan"])
        return f"{prefix}{0 if rng.random() < 0.33 else rng.randrange(cardinality)}"

    def make_amount() -> float | None:
        return (
            rng.choice(EDGE_CASE_AMOUNTS)
            if rng.random() < 0.2
            else rng.randrange(1000, 1040) / 100
        )

    def make_timestamps() -> list[datetime | None]:
        purchased = datetime(2023, 5, 1) + timedelta(hours=rng.randrange(5500))
        estimated = purchased + timedelta(days=rng.choice([-2, 5, 10]))
        approved = purchased + timedelta(minutes=rng.choice([-5, 0, 30, 3000]))
        delivered = estimated + timedelta(
            hours=rng.choice([-400, -120, -7, 0, 1, 168, 169])
        )
        timestamps = (purchased, approved, delivered, estimated)
        return [
            rng.choice(EDGE_CASE_TIMES) if rng.random() < 0.25 else ts
            for ts in timestamps
        ]

    def make_order_row(order_id: str | None) -> tuple:
        time_strings = (
            rng.choice(EDGE_CASE_TIME_STRINGS) if rng.random() < 0.2 else str(ts)
            for ts in make_timestamps()
        )
        return (order_id, make_skewed_key("c", 70), rng.choice(STATUSES), *time_strings)

    def make_item_row() -> tuple:
        return (
            make_skewed_key("o", 180),
            rng.randint(1, 4),
            make_skewed_key("p", 50),
            make_amount(),
            make_amount(),
        )

    def make_payment() -> tuple:
        installments = rng.choice([-1, 0, 1, 3, 7])
        return (
            rng.randint(1, 4),
            rng.choice(PAYMENT_TYPES),
            installments,
            make_amount(),
        )

    def inject_nulls(fields: tuple) -> tuple:
        return tuple(None if rng.random() < 0.05 else value for value in fields)

    def inject_duplicates(rows: list) -> list:
        rows = rows + rng.sample(rows, len(rows) // 5)
        return rng.sample(rows, len(rows))

    def make_stored_order(order_number: int) -> tuple:
        item_count = 220 if order_number % 70 == 0 else rng.choice([0, 1, 1, 2, 3, 5])
        items = [
            inject_nulls(
                (
                    position,
                    make_skewed_key("p", 130),
                    rng.choice(CATEGORIES),
                    make_amount(),
                    make_amount(),
                )
            )
            for position in range(1, item_count + 1)
        ]
        payments = [
            inject_nulls(make_payment()) for _ in range(rng.choice([0, 1, 1, 2, 5]))
        ]
        customer = (
            make_skewed_key("c", 120),
            make_skewed_key("u", 90),
            1000,
            rng.choice(CITIES),
            rng.choice(STATES),
        )
        order = (rng.choice(STATUSES), *make_timestamps())
        return (
            f"o{order_number}",
            order,
            customer,
            inject_duplicates(items),
            inject_duplicates(payments),
        )

    def make_update_row(update_id: int) -> tuple:
        changed_at = datetime(2023, 7, 1) + timedelta(days=rng.randrange(0, 130, 7))
        sent_at = changed_at + timedelta(
            seconds=rng.choice([-1, 5, 86_400, 86_401, 900_000])
        )
        return (
            update_id,
            changed_at,
            sent_at,
            *make_order_row(make_skewed_key("o", 150)),
        )

    def make_customer_row(customer_id: str | None) -> tuple:
        zip_text = rng.choice(
            ["01467", "7", "123456789", "1234567890", "12-3", "١٢", " 1", None]
        )
        unique_id = rng.choice(
            [
                None,
                "null",
                customer_id,
                f"u{rng.randrange(25)}",
                make_skewed_key("u", 25),
            ]
        )
        return (
            customer_id,
            unique_id,
            zip_text,
            rng.choice(CITIES),
            rng.choice(STATES),
        )

    def make_product_row(product_id: str | None) -> tuple:
        description = rng.choice(
            [None, "", 'red "soft" toy, 12\\', "tin\r\ncan\rof\npaint", " é "]
        )
        return (
            product_id,
            rng.choice(CATEGORIES),
            description,
            rng.choice([None, 0, -3, 40, 900]),
        )

    def make_dimension_keys(prefix: str, count: int) -> list[str | None]:
        return [
            None,
            "NA",
            *(f"{prefix}{n}" for n in [*range(count), *range(0, count, 4)]),
        ]

    return {
        "raw_orders": inject_duplicates(
            [make_order_row(make_skewed_key("o", 130)) for _ in range(200)]
        ),
        "raw_order_items": inject_duplicates([make_item_row() for _ in range(500)]),
        "raw_payments": inject_duplicates(
            [(make_skewed_key("o", 180), *make_payment()) for _ in range(300)]
        ),
        "raw_customers": inject_duplicates(
            [make_customer_row(key) for key in make_dimension_keys("c", 60)]
        ),
        "raw_products": inject_duplicates(
            [make_product_row(key) for key in make_dimension_keys("p", 45)]
        ),
        "stored_orders": [
            make_stored_order(order_number) for order_number in range(100, 400)
        ],
        "order_updates": inject_duplicates(
            [make_update_row(update_id) for update_id in range(500)]
        ),
        "incoming_documents": list(enumerate(EDGE_CASE_JSON_LINES))[::-1],
    }
