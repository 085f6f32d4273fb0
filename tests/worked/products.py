"""Example inputs and expected outputs for the sales transaction, product and pricing jobs."""

from datetime import datetime, timedelta
from math import log

from tests.worked.example import Example
from tests.worked.figures import sale


def moment(number: int) -> datetime:
    return datetime(2025, 1, 1) + timedelta(hours=number)


def make_basket_sales(*baskets: tuple[int, ...]) -> list[tuple]:
    return [
        (moment(n), 1000, item, 2, 1)
        for n, items in enumerate(baskets)
        for item in items
    ]


def make_products(*ids: int) -> list[tuple]:
    return [(id_, str(id_), "Desk", None, None, 100) for id_ in ids]


EXAMPLES = {
    "double_entries": Example(
        agent_sales=[
            *(sale("2024-12-31 23:59:58", -7), sale("2025-01-01 00:00:03", -7)),
            *(sale("2025-01-01 00:00:04", 9), sale("2025-01-01 00:00:08", -7)),
            sale("2025-01-01 00:00:13.001", -7),
        ],
        result="""
            2025-01-01 00:00:03 | 1000 | 2000 | 2024-12-31 23:59:58 | 1 | -7
            2025-01-01 00:00:08 | 1000 | 2000 | 2024-12-31 23:59:58 | 2 | -7
        """,
    ),
    "match_returns": Example(
        agent_sales=[
            ("2024-12-01 12:00", 1000, 2000, 9, 70),
            ("2025-01-01 12:00", 1000, 2000, 3, 90),
            ("2025-01-02 12:00", 1000, 2000, 0, 1),
            ("2025-02-01 12:00", 1000, 2000, -3, 80),
            ("2025-04-01 12:00", 1000, 2000, -1, 95),
            ("2025-04-01 12:00:00.001", 1000, 2000, -1, 90),
            ("2025-02-01 12:00", 1001, 2000, -1, 90),
        ],
        result="""
            2025-02-01 12:00        | 1000 | 2000 | -3 | 2025-01-01 12:00 | 3 | -10 | false
            2025-04-01 12:00        | 1000 | 2000 | -1 | 2025-01-01 12:00 | 3 | 5   | true
            2025-04-01 12:00:00.001 | 1000 | 2000 | -1 | -                | - | -   | -
            2025-02-01 12:00        | 1001 | 2000 | -1 | -                | - | -   | -
        """,
    ),
    "top_products_per_agent": Example(
        products=make_products(1, 2, 3, 4),
        agent_sales=[
            sale(moment(0), n, product_id=p) for p, n in enumerate([99, 10, 10, 50, 30])
        ]
        + [sale("2024-12-31", -1, product_id=1)],
        result="""
            1000 | 2025 | 1 | 3 | Desk | 50 | 0.5
            1000 | 2025 | 2 | 4 | Desk | 30 | 0.3
            1000 | 2025 | 3 | 1 | Desk | 10 | 0.1
            1000 | 2024 | 1 | 1 | Desk | -1 | -
        """,
    ),
    "product_abc_classes": Example(
        products=make_products(0, 1, 2, 3, 4, 5),
        agent_sales=[
            sale("2025-05-05", n, product_id=p)
            for p, n in enumerate([5, 40, 40, 15, 0])
        ],
        result="""
            1 | 40 | 1 | 0.4  | A
            2 | 40 | 2 | 0.8  | A
            3 | 15 | 3 | 0.95 | B
            0 | 5  | 4 | 1    | C
            4 | 0  | - | -    | no_revenue
            5 | -  | - | -    | unsold
        """,
    ),
    "products_sold_together": Example(
        agent_sales=make_basket_sales((1, 2), (1, 2, 3), (1, 2, 3), (1,), (4,))
        + [(moment(0), 1000, 3, -1, 1)],
        result="1 | 2 | 3 | 4 | 3 | 3/4 | 5/4",
    ),
    "frequent_bundles": Example(
        agent_sales=make_basket_sales(
            *[(2, 9, 10, 11)] * 10, (2, 9, 10), *[(5, 6, 7)] * 9
        ),
        result="""
            2,9,10    | 3 | 11
            2,9,11    | 3 | 10
            2,10,11   | 3 | 10
            9,10,11   | 3 | 10
            2,9,10,11 | 4 | 10
        """,
    ),
    "product_families": Example(
        products=make_products(1, 2, 3, 4, 5, 6),
        agent_sales=make_basket_sales(
            *[(3, 1), (3, 2), (4, 5)] * 3, *[(2,)] * 27, *[(5,)] * 28
        ),
        result="""
            1 | 1 | 3 | 1
            2 | 1 | 3 | 1
            3 | 1 | 3 | 2
            4 | 4 | 1 | 0
            5 | 5 | 1 | 0
            6 | 6 | 1 | 0
        """,
    ),
    "discount_bands": Example(
        agent_sales=list(
            map(sale, map(moment, range(7)), [101, 100, 95, "94.99", 90, "89.99", -1])
        )
        + [sale(moment(0), 3, product_id=2002), (moment(9), 1000, 2000, 0, 1)],
        result="""
            1000 | 2025 | surcharge     | 1 | -1     | 1/8
            1000 | 2025 | list_price    | 1 | 0      | 1/8
            1000 | 2025 | up_to_5       | 1 | 5      | 1/8
            1000 | 2025 | up_to_10      | 2 | 15.01  | 2/8
            1000 | 2025 | over_10       | 2 | 111.01 | 2/8
            1000 | 2025 | no_list_price | 1 | -3     | 1/8
        """,
    ),
    "discount_at_historic_price": Example(
        product_feed=[
            (line_id, moment(hour), "00000001 ", None, None, None, price)
            for line_id, hour, price in [(1, 1, 70), (2, 1, 50), (3, 2, None)]
        ],
        agent_sales=[sale(moment(n), 50) for n in range(3)]
        + [sale("2024-01-01", 1, product_id=2002)],
        result="""
            1000 | 2025 | 3 | 1 | 150 | 25 | 50
            1000 | 2024 | 1 | 1 | 1   | -  | -
        """,
    ),
    "price_outliers": Example(
        agent_sales=[
            sale(moment(n), price)
            for n, price in enumerate(
                ["74.99", 75, 99, 99, 100, 101, 101, 102, 125, 1000]
            )
        ]
        + [sale(moment(n), 10 ** (n // 8), product_id=2001) for n in range(9)],
        result="""
            2025-01-01 00:00 | 1000 | 2000 | 74.99 | 100 | 1
            2025-01-01 09:00 | 1000 | 2000 | 1000  | 100 | 1
        """,
    ),
    # log2(quantity) is 0 and 2 with no discount, and 2 and 4 with a 50% discount.
    "discount_response": Example(
        agent_sales=[
            (moment(n), 1000, 2000, *qty_price)
            for n, qty_price in enumerate(
                [(1, 100), (4, 100), (4, 50), (16, 50)] * 8 + [(9, "49.99")]
            )
        ],
        result=f"2000 | 32 | {log(2)} | {log(4) / 50} | 1/2",
    ),
}
