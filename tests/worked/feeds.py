"""Worked examples for the feed validation and transformation jobs. All people are fictional."""

from tests.worked.example import Example


def make_sales_feed_row(
    line_id: int, sale_ts, agent_id=1000, product_id=2000, quantity="1", price="1"
) -> tuple:
    return (
        line_id,
        1,
        "2026-01-05 10:00:00.0005",
        sale_ts,
        agent_id,
        product_id,
        quantity,
        price,
    )


def article(line_id: int, sku, effective_at="2024-01-01", price=1, size=None) -> tuple:
    return line_id, effective_at, sku, "Desk", None, size, price


EXAMPLES = {
    "derive_user_names": Example(
        agent_roster=[
            (1, "Eva", "Berg"),
            (2, "EVA ", "Lind"),
            (3, "eva", None),
            (4, "Éva", None),
            (5, " Eva", "Ek"),
            (6, None, "Ek"),
            (7, "", "Ek"),
        ],
        result="""
            1 | Eva    | Berg | 3 | eva.berg
            2 | "EVA " | Lind | 3 | eva .lind
            3 | eva    | -    | 3 | -
            4 | Éva    | -    | 1 | éva
            5 | " Eva" | Ek   | 1 | " eva"
            6 | -      | Ek   | 0 | -
            7 | ""     | Ek   | 1 | ""
        """,
    ),
    "conform_sales_feed": Example(
        sales_feed=[
            make_sales_feed_row(
                1, " 2025-12-31T23:59:59.9995 ", quantity="+1.005", price=" -0.005"
            ),
            *[make_sales_feed_row(2, " ", quantity="9999999999.994", price=None)] * 2,
            make_sales_feed_row(
                3, "2025-02-29 10:00:00", quantity="9999999999.995", price="1,5"
            ),
            make_sales_feed_row(4, None, quantity="1.", price="٣"),
        ],
        result="""
            1 | 2026-01-01              | false | 1.01          | -0.01 | ""
            2 | 2026-01-05 10:00:00.001 | true  | 9999999999.99 | -     | ""
            3 | -                       | false | -         | -     | sale_ts,quantity,unit_price
            4 | -                       | false | -             | -     | quantity,unit_price
        """,
    ),
    "product_price_history": Example(
        product_feed=[
            article(1, "A1", "2021-01-01", "10"),
            article(2, "a1 ", "2022-01-01", "9.995"),
            article(3, "A1", "2024-01-01", "10"),
            article(4, "A1", "2023-01-01", "11"),
            article(5, "A1", "2023-01-01", "12"),
            article(6, "A1", None, "13"),
            article(7, "B", "2023-01-01", "9999999999.995"),
        ],
        result="""
            a1 | 1 | 2021-01-01 | 2023-01-01 | 10
            a1 | 2 | 2023-01-01 | 2024-01-01 | 12
            a1 | 3 | 2024-01-01 | 2099-12-31 | 10
        """,
    ),
    "check_not_null": Example(
        agent_roster=[(1, None, ""), (2, " ", "Ek")],
        product_feed=[article(3, None, effective_at=None)],
        target_feed=[(4, 1000, None, None)],
        sales_feed=[
            make_sales_feed_row(5, None),
            make_sales_feed_row(5, None),
            make_sales_feed_row(6, "", quantity="many"),
        ],
        result="""
            agent_roster | 1 | first_name
            product_feed | 3 | sku
            target_feed  | 4 | target_year
            target_feed  | 4 | target_amount
            sales_feed   | 5 | sale_ts
        """,
    ),
    "check_primary_key": Example(
        target_feed=[
            (n, agent, "2021-01-01", None) for n, agent in enumerate([1000, None, None])
        ],
        sales_feed=[
            make_sales_feed_row(9, "2020-12-31 23:59:59.9995", quantity="many"),
            *[make_sales_feed_row(1, "2026-01-01 10:00:00")] * 2,
            make_sales_feed_row(3, "", agent_id=7),
            make_sales_feed_row(2, "2026-01-05T10:00:00.001", agent_id=7),
        ],
        result="""
            sales_targets | 0 | 2021-01-01              | 1000 | -    | 1 | 1
            agent_sales   | 9 | 2021-01-01              | 1000 | 2000 | 1 | 1
            agent_sales   | 2 | 2026-01-05 10:00:00.001 | 7    | 2000 | 0 | 2
        """,
    ),
    "check_unique": Example(
        agent_roster=[
            (1, "BO ", "Orm"),
            (2, "Asa", "Ek"),
            (3, "Cy", "Ek"),
            (4, "CY", "EK"),
        ],
        product_feed=[
            article(1, "00000001 "),
            article(2, "1"),
            article(3, "x"),
            article(4, "X"),
        ],
        result="""
            user_name | bo       | 1 | 1 | 2
            user_name | cy.ek    | 0 | 2 | 1
            sku       | 00000001 | 1 | 1 | 2
            sku       | x        | 0 | 2 | 2
        """,
    ),
    "check_foreign_key": Example(
        sales_targets=[(7, "2021-01-01", 1), (7, "2022-01-01", 1)],
        target_feed=[(1, None, "2021-01-01", 1)],
        sales_feed=[
            make_sales_feed_row(1, None, 7, 8),
            make_sales_feed_row(1, None, 7, 8),
            make_sales_feed_row(2, "", 1000, 8),
        ],
        sale_corrections=[(1, "2026-01-01", "other", None, 1000, 1000, None, None)],
        result="""
            sales_targets    | agent_id   | 7    | 2
            sales_feed       | agent_id   | 7    | 1
            sales_feed       | product_id | 8    | 2
            sale_corrections | product_id | 1000 | 1
        """,
    ),
    "check_target_dates": Example(
        target_feed=[
            (1, 1000, "2026-01-01", 1),
            (2, None, "2026-01-02", None),
            (3, 1000, "2026-02-01", 1),
            (4, 1000, None, 1),
        ],
        result="""
            2 | -    | 2026-01-02 | 1 | 2
            3 | 1000 | 2026-02-01 | 2 | 1
        """,
    ),
    "check_bounds": Example(
        agent_roster=[(1, "😀" * 100 + "  ", " " + "x" * 100)],
        product_feed=[article(2, "s" * 30, price="9999999999.994", size="s" * 31)],
        target_feed=[(3, 1000, None, "-9999999999.995")],
        sales_feed=[
            make_sales_feed_row(
                4, "", quantity="0" * 20 + "1", price=f" +{'9' * 50}.999"
            )
        ]
        * 2,
        result="""
            agent_roster | 1 | last_name     | 100 | 101
            product_feed | 2 | product_size  | 30  | 31
            target_feed  | 3 | target_amount | 10  | 11
            sales_feed   | 4 | unit_price    | 10  | 51
        """,
    ),
}
