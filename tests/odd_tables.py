"""Small raw tables that cover edge cases. All data is synthetic."""

from __future__ import annotations

import json
import random
from datetime import datetime
from decimal import Decimal

from tests.support import line
from tillhouse.codes import DEMOGRAPHIC_VALUES
from tillhouse.sources.schemas import SALES_LINE_SCHEMA

HEADER = ",".join(SALES_LINE_SCHEMA.names).upper()

_LARGE_ID = 2**40
_HOUSEHOLDS = [-5, 0, *range(1, 38), _LARGE_ID + 5]
_PRODUCTS = [*range(1, 31), _LARGE_ID]
_STORES = [-1, 0, 63, 64, 65, 127, _LARGE_ID]
_BOUNDARY_DAYS = [-8, 0, 1, 7, 8, 364, 365, 366, 371, 372, 684, 711, 712, 730, 731]
_CAMPAIGNS = [
    (1, "TypeA", 1, 40),
    (2, "TypeB", 17, 16),
    (3, None, 200, 260),
    (4, "TypeA", 200, 230),
    (5, "typea", 360, 400),
    (6, "TypeC", 684, 726),
    (7, "TypeB", 685, 711),
    (8, "TypeD", 725, 760),
    (9, "(all)", -6, 30),
    (10, "TypeB", 500, 520),
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list]:
    """Generate rows for every raw table, including skewed keys, nulls, duplicates, refunds and boundary values."""
    rng = random.Random(seed)
    sales = _sales(rng)
    coupons = [
        (
            _LARGE_ID + rng.randint(1, 25),
            rng.choice([*_PRODUCTS, 99]),
            rng.randint(1, 9),
        )
        for _ in range(45)
    ]
    coupons += [(5, product, 3) for product in (1, 2, 3, 4, 5, 6)] + [
        (6, 500, 77),
        (7, 501, 4),
    ]
    redemptions = [
        (
            sale["household_key"],
            sale["day"],
            coupon[0],
            rng.choice([coupon[2], coupon[2], 77]),
        )
        for sale in rng.sample(sales, 150)
        for coupon in [
            rng.choice(
                [row for row in coupons if row[1] == sale["product_id"]] or coupons
            )
        ]
    ]
    mailings = [
        tuple(
            map(
                rng.choice,
                (
                    ["TypeA", "TypeB", None, "x"],
                    _HOUSEHOLDS[:25] + [900],
                    [*range(1, 10), 77],
                ),
            )
        )
        for _ in range(90)
    ]
    promotions = [
        (
            rng.choice([1, 1, 99, *_PRODUCTS[:8]]),
            rng.choice([*_STORES, 5000]),
            rng.choice([0, 1, 2, 52, 53, 54, 102, 103]),
            rng.choice(["0", "0", "0", "A", "a", "0 ", "3", "", None]),
            rng.choice(["0", "0", "0", "0", "D", "?", None]),
        )
        for _ in range(260)
    ]
    return {
        "transaction_data": sales,
        "causal_data": promotions + promotions[:20],
        "product": _generate_products(rng),
        "hh_demographic": [
            (
                key,
                *[
                    rng.choice([*allowed_values[:3], None, "other"])
                    for allowed_values in DEMOGRAPHIC_VALUES.values()
                ],
            )
            for key in [*_HOUSEHOLDS[:30], 101, 102, 107, 900]
        ],
        "campaign_desc": _CAMPAIGNS,
        "campaign_table": mailings + mailings[:9],
        "coupon": coupons + coupons[:5],
        "coupon_redempt": redemptions
        + redemptions[:12]
        + [(900, 800, 8, 77), (900, 800, 8, 2)],
        "transaction_files": _generate_delivery_files(sales),
        "model_documents": _generate_documents(),
    }


def _sales(rng: random.Random) -> list[dict]:
    def generate_amount(min_cents: int, max_cents: int) -> Decimal | None:
        return (
            None
            if rng.random() < 0.05
            else Decimal(rng.randint(min_cents, max_cents)) / 100
        )

    sales = []
    for basket in range(260):
        household = 1 if basket % 3 == 0 else rng.choice(_HOUSEHOLDS)
        day = rng.choice(_BOUNDARY_DAYS) if basket % 2 else rng.randint(1, 711)
        for _ in range(rng.randint(1, 8)):
            sales.append(
                line(
                    household_key=(
                        household if rng.random() < 0.95 else rng.choice(_HOUSEHOLDS)
                    ),
                    basket_id=_LARGE_ID + basket,
                    day=day + (rng.random() < 0.05),
                    product_id=(
                        1 if rng.random() < 0.33 else rng.choice([*_PRODUCTS, 99])
                    ),
                    quantity=rng.choice([-2, 0, 1, 1, 2, 3, rng.randint(20000, 99000)]),
                    sales_value=generate_amount(-9000, 90000),
                    store_id=rng.choice(_STORES),
                    retail_disc=generate_amount(-300, 50),
                    trans_time=rng.choice([-5, 5, 959, 1200, 2359, 2430]),
                    week_no=(day + 6) // 7 + (rng.random() < 0.1),
                    coupon_disc=rng.choice([0, generate_amount(-100, 20)]),
                    coupon_match_disc=generate_amount(-20, 0),
                )
            )
    yearly_spend = [
        (0, 0),
        (None, None),
        (0, 10),
        (10, 0),
        (100, 105),
        (100, 95),
        (-10, 50),
        (-10, -50),
        (100, "105.01"),
    ]
    for household, spend in enumerate(yearly_spend, 101):
        sales += [
            line(
                household_key=household,
                basket_id=household * 1000 + day,
                day=day,
                product_id=2,
                sales_value=value,
            )
            for day, value in zip((100, 500), spend)
        ]
    return sales + sales[:40]


def _generate_products(rng: random.Random) -> list[tuple]:
    column_choices = [
        [1, 2, None],
        ["PANTRY", "pantry", "CAFÉ", " ", None, "(all)", 'A "B", C'],
        ["National", "Private", "private", "Private ", None],
        [
            "TEA",
            "TEA ",
            "RICE",
            "SOAP",
            "ÖL",
            "SUNDRY LEDGER",
            "x no Commodity y",
            None,
        ],
        ["LOOSE", "BAGS", "two\nlines", "back\\slash", "No SubCommodity", None],
        ["1 KG", "\t2 L\N{NO-BREAK SPACE}", " ", "\N{EM SPACE}a b ", None],
    ]
    commodity_by_id = {1: "TEA", 2: "RICE", 98: "OATS"}
    clean_rows = [
        (key, 1, "PANTRY", "National", name, "LOOSE", "1 KG")
        for key, name in commodity_by_id.items()
    ]
    return clean_rows + [
        (key, *map(rng.choice, column_choices)) for key in _PRODUCTS[2:]
    ]


def _generate_delivery_files(sales: list[dict]) -> list[tuple]:
    def to_csv(sale: dict, **overrides) -> str:
        return ",".join(
            "" if value is None else str(value)
            for value in {**sale, **overrides}.values()
        )

    new_sale = line(basket_id=5, day=300)
    # Synthetic CSV lines that are intentionally malformed.
    malformed_lines = [
        to_csv(new_sale, quantity="two"),
        to_csv(new_sale, quantity=""),
        to_csv(new_sale, day=" 3"),
        to_csv(new_sale, basket_id="7.0E+10"),
        to_csv(new_sale, basket_id="1" * 19),
        to_csv(new_sale, sales_value="1.234"),
        to_csv(new_sale, sales_value='"1,234.50"'),
        to_csv(new_sale, sales_value="\N{ARABIC-INDIC DIGIT THREE}"),
        to_csv(new_sale) + ",9",
        "1,2,3",
        HEADER,
        " ",
    ]
    updated_line = to_csv(sales[0], day=700, sales_value="")
    reversed_column_lines = [
        ",".join(reversed(row.split(","))) for row in (HEADER.lower(), updated_line)
    ]
    quoted_lines = [
        ",".join(f'"{field}"' for field in row.split(","))
        for row in (HEADER, to_csv(new_sale, retail_disc=""))
    ]
    bodies = [
        "\n".join(
            [
                HEADER,
                to_csv(sales[0], quantity=7),
                "",
                to_csv(new_sale),
                to_csv(new_sale, quantity=-4),
                *malformed_lines,
            ]
        )
        + "\n",
        "\N{BYTE ORDER MARK}" + "\r\n".join(reversed_column_lines) + "\r\n\r\n",
        "\n".join(quoted_lines),
        f'{HEADER},NOTE,NOTE\n{to_csv(sales[9], day=-3)},"a, ""b""",\n{to_csv(new_sale, basket_id="9" * 18)},,1e3',
        f"{HEADER},Day\n{to_csv(new_sale)},4\n",
        "HOUSEHOLD_KEY,DAY\n1,2\n",
        f"\n{HEADER}\n{to_csv(new_sale)}\n",
        HEADER + "\n",
        "",
    ]
    bodies.append(bodies[0])
    return [
        (40 - 3 * index, datetime(2020, 1, 1 + index // 2), body)
        for index, body in enumerate(bodies)
    ]


def _generate_documents() -> list[tuple]:
    document = {
        "name": 'shop "é"\n',
        "Name": "ignored",
        "tables": [
            {
                "name": "sales",
                "source": "s.parquet",
                "kind": "fact",
                "grain": "line",
                "primaryKey": "id",
                "rowCount": _LARGE_ID,
                "isStorytellingTable": True,
                "$comment": "c",
                "columns": [
                    {"name": "a", "type": "Int64", "description": "d"},
                    {},
                    {"description": None},
                ],
                "hierarchies": [
                    {"name": "h", "levels": ["x", "y", "x"]},
                    {"levels": ["z"]},
                    {"name": "none"},
                ],
            },
            {"isStorytellingTable": None, "columns": None, "extra": {"deep": [1]}},
        ],
        "relationships": [
            {
                "from": "a",
                "fromColumn": "b",
                "to": "c",
                "toColumn": "d",
                "$comment": "e",
            },
            {},
        ],
        "measures": [
            {"name": name}
            for name in (
                "YoY Lift",
                "HH Flat",
                "Mailer Trend",
                "DISCOUNT",
                "Redeemed",
                None,
            )
        ],
    }
    valid_json = json.dumps(document)
    # Synthetic documents, some valid and some intentionally malformed.
    bodies = [
        valid_json,
        valid_json,
        "\n " + json.dumps(document, indent=2, ensure_ascii=False) + "\n",
        valid_json[:-1],
        valid_json[:300],
        valid_json + " junk",
        valid_json + "," + valid_json,
        f"[{valid_json}]",
        '{"tables": [], "measures": null, "relationships": [{"to": "x"}]}',
        "{'name': 'x', 'tables': [{}]}",
        "null",
        "7",
        "",
    ]
    return list(enumerate(bodies))
