"""A small synthetic snapshot consisting mostly of edge cases.

Values are sampled from short lists, so ties, duplicates and key collisions are common.
"""

import json
import random
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from starmart.sources.snapshot import SNAPSHOT_SCHEMAS, table_path

# Includes month and quarter boundaries, and times skipped or repeated by DST transitions.
LOAD_TIMES = [
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 9, 2, 30, 0, 1),
    datetime(2025, 3, 31, 23, 59, 59, 999999),
    datetime(2025, 7, 1),
    datetime(2025, 8, 15, 12),
    datetime(2025, 11, 2, 1, 30),
]
SALE_TIMES = [
    datetime(2023, 3, 31, 23, 59, 59, 999999),
    datetime(2023, 4, 1),
    datetime(2023, 9, 30, 23, 59, 59),
    datetime(2024, 2, 29, 8),
    datetime(2024, 12, 31, 23, 30),
    *LOAD_TIMES,
]
EDGE_CASE_TEXTS = [
    ' a,"b"\\ ',
    "line\nbreak",
    "crlf\r\nand\rcr",
    "Ölmü 😀",
    "#",
    '"\0"',
    "\\",
    "\t",
]

SALE_IDS = [f"T{n}" for n in range(120)] + ["", " T1", "t1", "T" * 30, "\uffff", "😀"]
CUSTOMER_IDS = [f"C{n}" for n in range(1, 25)]
PRODUCT_IDS = ["P41000", "P1", "P2", "P3", "P4", "P5", "p1", ""]
REGIONS = ["Varnmark", "Kestmoor", "varnmark", "Varnmark ", "Ølvmere", "", None]
CATEGORIES = ["Audio", "Optics", "Toys, Games", "", None]
NAMES = [
    "Ada Vell",
    "Ada Vell 12",
    "Ada 12 ",
    "123",
    "A&B",
    "  ",
    "",
    "é" * 50,
    "é" * 51,
    None,
]
EMAILS = [f"User{n}@Mail.Example" for n in range(150)] + [
    None,
    "",
    " a@b.io",
    "a@b.io\n",
] * 30
JOIN_DATES = [
    "2021-04-07",
    "2021/04/07",
    "2021-04-07T23:00Z",
    "2021-4-7",
    "2021-02-30",
    "",
    None,
]
POINTS = [
    "10",
    " 7 ",
    "+5",
    "-3",
    "1000000",
    "1000001",
    "99999999999",
    "1.5",
    "n/a",
    "",
    None,
]


def _parse_decimals(*texts: str | None) -> list[Decimal | None]:
    return [text and Decimal(text) for text in texts]


PRICES = _parse_decimals(
    "10.10", "10.10", "11.11", "11.12", "500.00", "1000.01", "0", "-5.55"
)
DISCOUNTS = _parse_decimals("0", "0", "0.05", "0.15", "1", None)


class _RandomDataGenerator(random.Random):
    def sale(self) -> dict:
        choice = self.choice
        return {
            "transaction_id": choice([*SALE_IDS, *["T0"] * 30, "T" * 31, None, None]),
            "customer_id": choice(
                [*CUSTOMER_IDS, *["C1"] * 12, " C2 ", "C3C3", "c4", "C99", None]
            ),
            "product_id": choice([*PRODUCT_IDS * 2, "P9", "P" * 21, None]),
            "product_name": choice(
                ["Kettle", "Lamp", "N" * 256, None, *EDGE_CASE_TEXTS]
            ),
            "category": choice([*CATEGORIES, "c" * 101]),
            "price": choice([*PRICES * 2, Decimal("99999999.99"), None]),
            "quantity": choice([1, 2, 3] * 6 + [0, -1, -(2**31), 2**31 - 1, None]),
            "discount": choice(
                [*DISCOUNTS * 3, *_parse_decimals("-0.01", "1.01", "101")]
            ),
            "date": choice(
                [*SALE_TIMES, datetime(1969, 12, 31, 23, 59, 59, 500000), None]
            ),
            "region": choice([*REGIONS * 2, "r" * 50, "r" * 51]),
            "insert_date": choice(LOAD_TIMES),
            "update_date": choice(LOAD_TIMES),
        }

    def fact(self, transaction_id: str) -> dict:
        return self.sale() | {
            "transaction_id": transaction_id,
            "customer_id": self.choice([*CUSTOMER_IDS, *["C1"] * 24]),
            "product_id": self.choice(PRODUCT_IDS),
            "quantity": self.choice([1, 2, 3, 40]),
            "price": self.choice(PRICES),
            "discount": self.choice(DISCOUNTS),
            "total_value": self.choice(
                _parse_decimals("9.60", "10.09", "1000", "1000.01", "-7", None)
            ),
            "transaction_datetime": self.choice(SALE_TIMES),
        }

    def raw_customer(self) -> dict:
        choice = self.choice
        malformed_ids = [" C2", "C3C3", "c4", "", "  ", "C" + "1" * 20, None]
        return {
            "customer_id": choice([*CUSTOMER_IDS[:20], *["C1"] * 10, *malformed_ids]),
            "customer_name": choice([*NAMES, "n" * 101, *EDGE_CASE_TEXTS]),
            "email": choice([*EMAILS, *["e" * 60 + "@mail.example"] * 10]),
            "region": choice([*REGIONS, " unknown ", "r" * 21]),
            "join_date": choice(JOIN_DATES),
            "loyalty_points": choice(POINTS),
        }

    def customer(self, customer_id: str) -> dict:
        return {
            "customer_id": customer_id,
            "customer_name": self.choice(EDGE_CASE_TEXTS),
            "email": self.choice(["ada@mail.example", None]),
            "region": self.choice(["VARNMARK", "NA"]),
            "join_date": self.choice([date(2023, 3, 31), date(2024, 2, 1), None]),
            "loyalty_points": self.choice([0, 5, 1_000_000]),
            "insert_date": self.choice(LOAD_TIMES),
            "update_date": self.choice(LOAD_TIMES),
        }

    def sale_record(self) -> dict:
        choice, flat_sale = self.choice, self.sale()
        price = choice([10.1, "10.105", 2.675, 1e12, "on request", None, 500, 500])
        product = {
            "id": flat_sale["product_id"],
            "name": flat_sale["product_name"],
            "price": price,
            "x": [1],
        }
        return {
            "transaction_id": choice([flat_sale["transaction_id"]] * 9 + [7]),
            "customer_id": flat_sale["customer_id"],
            "product": choice(
                [product] * 9 + [None, "P1", [product], json.dumps(product)]
            ),
            "quantity": choice([1, 2, "3", -1, 2.5, 2**31, "a few", True, None]),
            "discount": choice([0, 0.05, "0.125", "5%", None]),
            "date": choice(
                ["2025/3/9 2:30:0", "03-05-2023", "13-05-2023", "2023-02-30", "", None]
            ),
            choice(["region", "region", "Region"]): flat_sale["region"],
        }

    def files(self, record_factory) -> list[dict]:
        def make_json_array() -> str:
            records = [record_factory() for _ in range(15)]
            sparse_records = [
                {k: v for k, v in r.items() if self.random() > 0.05} for r in records
            ]
            return json.dumps(
                sparse_records, indent=self.choice([None, 2]), ensure_ascii=False
            )

        valid_bodies = [make_json_array() for _ in range(7)]
        # These file bodies are intentionally empty, incomplete or malformed.
        edge_case_bodies = [
            "",
            " \r\n",
            "[ ]",
            "[{}]",
            "{}",
            "[null]",
            "[{}, 1]",
            valid_bodies[0][:-1],
            valid_bodies[0] + "]",
        ]
        file_names = ["_a.json", ".b", "c d%20+.json", "e/f:g.gz", "Ü[1]*.json"]
        file_names += [f"file{n}.json" for n in range(20)]
        return [
            {
                "file_name": name,
                "received_at": self.choice(LOAD_TIMES[-3:]),
                "body": body,
            }
            for name, body in zip(
                file_names, [*valid_bodies, valid_bodies[0], *edge_case_bodies]
            )
        ]


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    generator = _RandomDataGenerator(seed)
    sales_raw = [generator.sale() for _ in range(500)]
    replayed_rows = [row for row in sales_raw if row["insert_date"] == LOAD_TIMES[3]]
    sales_raw += [row | {"insert_date": datetime(2025, 7, 2)} for row in replayed_rows]
    sales_raw += [
        row | {"insert_date": datetime(2025, 7, 3)}
        for row in replayed_rows + replayed_rows[:1]
    ]
    sales_raw += [
        generator.sale() | {"price": None, "insert_date": datetime(2025, 7, 4)}
    ] * 3
    gold_customers = [
        generator.customer(customer_id) for customer_id in CUSTOMER_IDS[:14]
    ]
    gold_customers[3] |= {"region": None, "loyalty_points": None}
    return {
        "sales_files": generator.files(generator.sale_record),
        "customer_files": generator.files(generator.raw_customer),
        "sales_raw": sales_raw,
        "customers_raw": [
            generator.raw_customer() | {"insert_date": generator.choice(SALE_TIMES)}
            for _ in range(110)
        ],
        "etl_metadata": [
            {"load_name": "sales_silver", "last_insert_date": LOAD_TIMES[0]},
            {"load_name": "other", "last_insert_date": LOAD_TIMES[-1]},
        ],
        "silver_sales": [
            generator.sale() | {"transaction_id": sale_id}
            for sale_id in [*SALE_IDS[40:], "T" * 31]
        ],
        "silver_customers": [
            generator.customer(customer_id) for customer_id in CUSTOMER_IDS[10:16]
        ],
        "gold_customers": gold_customers,
        "gold_products": [
            generator.sale()
            | {
                "product_id": product_id,
                "product_name": generator.choice(["Kettle", "Lamp"]),
            }
            for product_id in PRODUCT_IDS[:-1]
        ],
        "gold_transactions": [generator.fact(sale_id) for sale_id in SALE_IDS[:80]],
    }


def write_snapshot(snapshot_dir: Path, tables: dict[str, list[dict]]) -> Path:
    """Write a Parquet snapshot; omitted tables are written empty."""
    for name, schema in SNAPSHOT_SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, table_path(str(snapshot_dir), name))
    return snapshot_dir
