"""A small shop dataset of mostly edge cases: nulls, ties, duplicates, orphaned foreign keys and boundary values.

All content, including the malformed text, is synthetic test data.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from math import nan
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aislerank.sources import schemas

EVENT_TYPES = [
    "view",
    "view",
    "cart",
    "cart",
    "purchase",
    "purchase",
    "wishlist",
    "Purchase",
    "\xa0cart\t",
    "",
    None,
]
CLICK_TYPES = [
    "view",
    "view",
    "view",
    "addtocart",
    "transaction",
    "transaction",
    "View",
    None,
]
CATEGORIES = ["tea", " Tea\t", "board-games", "CAFÉ", "", "NA", None]
BRANDS = ["acme", " ACME\xa0", "Øst", "", "null", None]
PRICES = [-1.0, 0.0, 0.01, 20.0, 20.01, 50.0, 150.0, 300.0, 600.0, 600.5, nan, None]
RATINGS = [0.0, 2.5, 2.9, 3.3, 3.5, 4.0, 4.5, 5.0, 5.1, nan, None]
TITLES = [
    'a "quoted", title',
    "two\nlines\r\nand\rmore",
    " padded ",
    "back\\slash\\",
    "茶 🌿",
    "",
    "None",
    None,
]
VALID_TIMESTAMPS = [
    "2025-01-31",
    "2024-12-31T23:30:00-01:00",
    "2025-02-01 00:10:00.5+05:30",
    "\xa02025-10-15T00:00:00Z\t",
    "2025-11-14T01:00:00.000001",
    "1969-12-31 23:59:59.999999",
]
INVALID_TIMESTAMPS = [
    "2025-02-30",
    "2025-01-01T24:00:00",
    "2025-01-01 10:00",
    "2025-1-1",
    "soon",
    "",
]
TIMESTAMP_STRINGS = [*VALID_TIMESTAMPS, *INVALID_TIMESTAMPS, None]
INTERESTS = [
    "['tea']",
    "[ 'tea' ,\"tea\",'board-games' ]",
    "[\"kids' crafts\", 'salt, pepper', ' Board-Games ', '']",
    "['other', 'café']",
    "[]",
    "['tea',]",
    "['tea', 1]",
    "['tea'] and more",
    "['te",
    "tea",
    " ",
    None,
]
TOKENS = [
    *(
        "category:tea",
        "category:other",
        "brand:acme",
        "price:budget",
        "price:nan",
        "rating:good",
    ),
    *(
        "gender:female",
        "gender:nan",
        "tenure:loyal",
        "age:18_25",
        "interest:tea",
        "interest:salt, pepper",
    ),
]
PROPERTIES = ["category", "available", "Category"]
START = datetime(2025, 1, 31)


def _add_duplicates(rows: list[tuple], rng: Random) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _generate_feed_body(rng: Random) -> str | None:
    fields = {
        "id": [1, 2, 3, 90, 91, "7", None],
        "title": TITLES,
        "category": CATEGORIES,
        "price": [1.5, 20, 1e3, "9.99", "NaN", True, [1], None],
        "rating": [4.5, {"stars": 3}],
        "stock": [0, 12, "many"],
        "Brand": ["wrong case"],
        "brand": BRANDS,
        "images": [
            ["a.png", "b.png"],
            [None, "b.png"],
            [],
            "a.png",
            {"title": "nested"},
            None,
        ],
    }
    entries = [
        {
            name: rng.choice(values)
            for name, values in fields.items()
            if rng.random() < 0.85
        }
        for _ in range(rng.randrange(5))
    ]
    valid_body = json.dumps(
        {"products": entries + rng.choice([[], [], [7], [None]]), "total": 3}
    )
    malformed_bodies = [
        valid_body[:-9],
        valid_body + "}",
        valid_body + valid_body,
        f"[{valid_body}]",
        '{"products": {}}',
        "<p>",
        "",
        None,
    ]
    return rng.choice([*[valid_body] * 8, f" {valid_body}\n", *malformed_bodies])


def generate_edge_case_tables(seed: int = 7) -> dict[str, tuple[str, list[tuple]]]:
    """Return each table's DDL schema and rows, keyed by table name. User 1 and product 1 are hot keys."""
    rng = Random(seed)
    pick = rng.choice

    def sample_timestamp() -> datetime | None:
        offset = timedelta(
            days=pick([0, 1, 2, 30, 31, 61, 62, 150, 151]),
            microseconds=pick([0, 0, 1, -1]),
        )
        return None if rng.random() < 0.08 else START + offset

    def sample_skewed_id(max_id: int) -> int:
        return 1 if rng.random() < 1 / 3 else rng.randint(1, max_id)

    def sample_bias_and_factors() -> tuple[float, list[float]]:
        factors = [rng.randint(-4, 4) / 8 for _ in range(16)]
        return pick([0.0, 0.25, -0.5]), pick([factors, factors, [0.0] * 16, [0.5] * 16])

    def sample_string_key(prefix: str) -> str | None:
        malformed_keys = [
            f" {prefix}1",
            f"{prefix.lower()}1",
            f"{prefix}🌿",
            f"{prefix}\uffee",
        ]
        return pick([*[f"{prefix}{sample_skewed_id(12)}"] * 8, *malformed_keys, None])

    def sample_epoch_millis() -> int:
        return (
            pick([-1, 0, 0, 0, 1, 30]) * 86_400_000
            + rng.randrange(8) * 1_800_000
            + pick([0, 0, 1])
        )

    rows = {
        schemas.INTERACTIONS.name: [
            (
                3 * n,
                pick([sample_skewed_id(30)] * 9 + [None]),
                sample_skewed_id(28),
                pick(EVENT_TYPES),
                sample_timestamp(),
            )
            for n in range(400)
        ],
        schemas.SHOP_EVENTS.name: [
            (
                2 * n,
                sample_string_key("U"),
                sample_string_key("P"),
                pick(EVENT_TYPES),
                pick(TIMESTAMP_STRINGS),
            )
            for n in range(200)
        ],
        schemas.SHOP_PRODUCTS.name: [
            (
                f"P{sample_skewed_id(15)}",
                pick(TITLES),
                pick(CATEGORIES),
                pick(BRANDS),
                pick(PRICES),
                pick(RATINGS),
            )
            for _ in range(40)
        ],
        schemas.SHOP_USERS.name: [
            (f"U{sample_skewed_id(15)}", None, pick(BRANDS), text)
            for text in TIMESTAMP_STRINGS * 2
        ],
        schemas.CLICKSTREAM.name: [
            (
                sample_epoch_millis(),
                sample_skewed_id(40),
                pick(CLICK_TYPES),
                sample_skewed_id(14),
                pick([sample_skewed_id(12)] * 4 + [None]),
            )
            for _ in range(300)
        ],
        schemas.ITEM_PROPERTIES.name: [
            (
                sample_epoch_millis(),
                sample_skewed_id(10),
                pick([*PROPERTIES, f"code_{sample_skewed_id(14)}"]),
                pick(["0", "0", "é", None]),
            )
            for _ in range(400)
        ],
        schemas.ORDER_LINES.name: [
            (
                sample_skewed_id(14),
                pick([sample_skewed_id(6), sample_skewed_id(6), None]),
            )
            for _ in range(60)
        ],
    }
    rows = {name: _add_duplicates(table, rng) for name, table in rows.items()} | {
        schemas.PRODUCTS.name: [
            (
                n,
                pick(TITLES),
                pick(TITLES),
                pick(CATEGORIES),
                pick(PRICES),
                pick(RATINGS),
                n,
                pick(BRANDS),
                None,
            )
            for n in range(2, 36)
        ],
        schemas.USERS.name: [
            (
                n,
                pick(["female", "Male ", "nan", None]),
                pick([-1.0, 0.0, 12.0, 25.0, 25.5, 60.0, 61.0, nan, None]),
                pick(TIMESTAMP_STRINGS),
                INTERESTS[n % len(INTERESTS)],
                pick(CATEGORIES),
                pick([0, 1, None]),
            )
            for n in range(3, 45)
        ],
        schemas.PRODUCT_FEED.name: [
            (
                n,
                sample_timestamp() or START,
                pick([200] * 6 + [503, None]),
                _generate_feed_body(rng),
            )
            for n in range(70)
        ],
        schemas.ORDERS.name: [
            (
                n,
                pick([sample_skewed_id(4), sample_skewed_id(4), None]),
                sample_timestamp(),
            )
            for n in range(1, 12)
        ],
    }
    specs = [
        spec
        for spec in vars(schemas).values()
        if isinstance(spec, schemas.TableSpec) and spec.name in rows
    ]
    factors_ddl = "bias double, factors array<float>"
    return {spec.name: (spec.ddl, rows[spec.name]) for spec in specs} | {
        "user_factors": (
            f"user_id bigint, {factors_ddl}",
            [(n, *sample_bias_and_factors()) for n in range(1, 50) if n % 5],
        ),
        "product_factors": (
            f"product_id bigint, {factors_ddl}",
            [(n, *sample_bias_and_factors()) for n in range(1, 31) if n % 7],
        ),
        "token_factors": (
            f"token string, {factors_ddl}",
            [(token, *sample_bias_and_factors()) for token in TOKENS],
        ),
        "part": (
            "p_partkey bigint, p_retailprice double",
            [(n, pick(PRICES)) for n in range(32)],
        ),
        "customer": ("c_custkey bigint", [(1,), (2,)]),
    }


def write_edge_case_tables(data_dir: Path, seed: int = 7, empty: bool = False) -> str:
    """Write the tables as Parquet files with timezone-naive timestamps and return the directory path.

    If ``empty`` is true, write only the schemas.
    """
    for name, (ddl, rows) in generate_edge_case_tables(seed).items():
        schema = to_arrow_schema(
            StructType.fromDDL(ddl.replace(" timestamp", " timestamp_ntz"))
        )
        records = (
            [] if empty else [dict(zip(schema.names, row, strict=True)) for row in rows]
        )
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
