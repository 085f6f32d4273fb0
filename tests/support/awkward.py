"""A small edge-case dataset that violates every assumption the input tables do not guarantee.

Keys are skewed: one agent, one product, one name and one address each account for about a third
of the rows. Sales reference unknown agents and products, targets start on arbitrary dates, names
collide case-insensitively, IDs exceed 32 bits, amounts reach their precision limits, and
timestamps fall on period boundaries and DST transitions.

All names, credentials, addresses and injection strings are synthetic test data.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

BIGINT_OFFSET = 2**40
HOT_AGENT = 1000
HOT_PRODUCT = 2000
UNKNOWN_AGENT = 77
UNKNOWN_PRODUCT = BIGINT_OFFSET + 99
MAX_AMOUNT = Decimal("9999999999.99")

EDGE_TIMES = [
    datetime(1969, 12, 31, 23, 59, 59, 999999),
    datetime(2000, 1, 1),
    datetime(2022, 12, 31, 23, 59, 59, 999999),
    datetime(2023, 1, 1),
    datetime(2024, 2, 29, 12),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 9, 3, 30),
    datetime(2025, 11, 2, 1, 30),
    datetime(2025, 12, 31, 12),
    datetime(2025, 12, 31, 12, 0, 0, 1),
    datetime(2026, 1, 1),
    datetime(2099, 12, 30, 23, 59, 59),
    datetime(2099, 12, 31),
    datetime(2100, 6, 1),
]
TIME_TEXTS = [
    *(
        None,
        "",
        "  ",
        "today",
        "2026-01-05",
        "2026-02-30 10:00:00",
        "2026-01-05 24:00:00",
    ),
    *(
        "2026-01-05 10:00:60",
        "0000-01-01 00:00:00",
        "0001-01-01 00:00:00",
        "2026-1-5 1:00:00",
    ),
    *(
        "2026-01-05T23:59:59.9995",
        " 2026-01-05 10:00:00.0004 ",
        "2026-01-05 10:00:00.1234567",
    ),
    *("2026-01-05 10:00:00.", "2026-01-05 10:00:00\n", "2026-01-05 10:00:00Z"),
    *("2025-03-09 02:30:00", "9999-12-31 23:59:59.9994", "9999-12-31 23:59:59.9995"),
]
NUMBER_TEXTS = [
    *(
        None,
        "",
        "two",
        "1,5",
        "1e3",
        ".5",
        "5.",
        "４",
        "NaN",
        "--1",
        "\t3",
        "3\n",
        " +3 ",
        "-0",
    ),
    *(
        "0.005",
        "-0.005",
        "2.0049999",
        "9999999999.994",
        "9999999999.995",
        "-99999999999.996",
    ),
    *("10000000000", "0" * 60 + "7", "9" * 3000, "1." + "4" * 3000, "x" * 5000),
]
FEED_AMOUNTS = [
    *(None, "0", "-3.005", "10.004", "10.005", "10", "25.5", "25.5"),
    *("9999999999.9949", "9999999999.995", "-99999999999999.9999"),
]


def make_edge_case_rows(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    agents = _make_agents(rng)
    products = _make_products(rng)
    sales = _make_sales(rng, agents, products)
    logins, views = _make_request_logs(rng, agents)
    return dict(
        sales_agents=agents,
        products=products,
        sales_targets=_make_targets(rng, agents),
        agent_sales=sales,
        agent_roster=_make_roster(rng),
        product_feed=_make_product_feed(rng, products),
        target_feed=_make_target_feed(rng, agents),
        sales_feed=_shuffle_with_duplicates(rng, _make_sales_feed(rng, sales)),
        sale_corrections=_shuffle_with_duplicates(rng, _make_corrections(rng, sales)),
        login_requests=_shuffle_with_duplicates(rng, logins),
        dashboard_requests=_shuffle_with_duplicates(rng, views),
        report_templates=[
            (
                "statement",
                "<%=Year%>$1\\<%=%><%=Sales%>|<%=SalesDetails%>|<%=Discount%><%=Sales",
            ),
            (
                "notice_red",
                "<%=FirstName%> <%=LastName%><%=a\nb%><%=year%> 5%> <%=PrevSales%>",
            ),
            (
                "notice_green",
                "<%=<%=Year%>%><%=Status%><%=Status%><%=SalesTarget%><%=>",
            ),
        ],
    )


def _choose_skewed(rng: Random, values: list):
    """Return the first value with probability 1/3, otherwise a uniformly random value."""
    return values[0] if rng.random() < 1 / 3 else rng.choice(values)


def _maybe_choose_edge_case(
    rng: Random, default: object, edge_cases: list, probability: float = 0.05
):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _make_line_ids(count: int) -> list[int]:
    return [
        3 * index + (BIGINT_OFFSET if index > count // 2 else 0)
        for index in range(count)
    ]


def _shuffle_with_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    """Return the rows in random order, with 10% duplicated and one row repeated many times."""
    rows_with_duplicates = rows + rng.sample(rows, len(rows) // 10) + [rows[5]] * 40
    rng.shuffle(rows_with_duplicates)
    return rows_with_duplicates


def _make_agents(rng: Random) -> list[tuple]:
    edge_case_agents = [
        (HOT_AGENT, "House", "Desk", "house", "token-house"),
        (-5, "Åsa", "<%=Year%>", "Åsa ", "shared-token"),
        (1002, "A&B <x>", "O'Neil", "o'neil", "it's-a-token"),
        (1003, "Åsa", "Holm", "åsa", "token-1003"),
        (1004, "Eva", "L" * 120, "ÅSA  ", "shared-token"),
        (BIGINT_OFFSET, "Eva ", "Berg", "eva.berg", ""),
    ]
    tokens = [
        "shared-token",
        "Shared-Token",
        *(f"token-{index}" for index in range(40)),
    ]
    regular_agents = [
        (
            1100 + 7 * index,
            f"First{index}",
            "Last",
            f"user{index}",
            _choose_skewed(rng, tokens),
        )
        for index in range(24)
    ]
    return edge_case_agents + regular_agents


def _make_products(rng: Random) -> list[tuple]:
    names = ["Desk", "A&B <x> & <y>", "<%=Year%> $1 \\", 'Lamp 27" 😀', ""]
    colors = ["Red", "RED  ", " red", None, "", "null"]
    prices = [
        "100",
        "0",
        "-5",
        "0.01",
        MAX_AMOUNT,
        *(rng.randrange(5, 300) for _ in range(130)),
    ]
    skus = ["007", "7", "ab-1", "AB-1 ", *(f"{index:05d}" for index in range(131))]
    ids = [
        HOT_PRODUCT + 3 * index + (BIGINT_OFFSET if index > 110 else 0)
        for index in range(135)
    ]
    sizes = [None, "24x60", "24X60 "]
    return [
        (id_, sku, *map(rng.choice, (names, colors, sizes)), Decimal(price))
        for id_, sku, price in zip(ids, skus, prices, strict=True)
    ]


def _make_targets(rng: Random, agents: list[tuple]) -> list[tuple]:
    edge_case_dates = [
        date(2023, 7, 15),
        date(2025, 12, 31),
        date(2099, 12, 31),
        date(2100, 1, 1),
    ]
    rows = []
    for agent_id in [
        UNKNOWN_AGENT,
        *(agent[0] for agent in agents if agent[0] != 1100),
    ]:
        start_dates = [
            date(year, 1, 1) for year in range(2021, 2027) if rng.random() < 0.7
        ]
        start_dates += [start for start in edge_case_dates if rng.random() < 0.15]
        for start in start_dates:
            amount = Decimal(rng.randrange(100_000, 900_000)) / 100
            rows.append(
                (
                    agent_id,
                    start,
                    _maybe_choose_edge_case(
                        rng, amount, [0, "-100.5", MAX_AMOUNT], 0.15
                    ),
                )
            )
    return rows


def _make_sales(rng: Random, agents: list[tuple], products: list[tuple]) -> list[tuple]:
    agent_ids = [*(agent[0] for agent in agents[:-2]), UNKNOWN_AGENT]
    prices = {product[0]: product[-1] for product in products[:-3]} | {
        UNKNOWN_PRODUCT: Decimal(9)
    }
    product_ids = list(prices)
    sales = {}

    def add_sale(sale_ts: datetime, agent_id: int, product_id: int) -> None:
        quantity = _maybe_choose_edge_case(
            rng, rng.randint(1, 4), [0, -1, -1, -3, "0.05", "-0.04"], 0.15
        )
        price_percent = _maybe_choose_edge_case(
            rng, rng.choice([100, 95, 90, 87, 50]), [0, -100, 49, 1000], 0.08
        )
        price = min(round(prices[product_id] * price_percent / 100, 2), MAX_AMOUNT)
        sales[sale_ts, agent_id, product_id] = (quantity, price)

    for index in range(900):
        sale_ts = datetime(2020, 10, 1) + timedelta(
            milliseconds=rng.randrange(165_000_000_000)
        )
        sale_ts, agent_id = _maybe_choose_edge_case(
            rng, sale_ts, EDGE_TIMES
        ), _choose_skewed(rng, agent_ids)
        start = rng.randrange(0, 40, 2)
        basket = [
            product for product in product_ids[start : start + 5] if rng.random() < 0.7
        ]
        if index < 13:
            basket = product_ids[60:63] + rng.sample(product_ids, rng.randint(40, 60))
        for product_id in [*basket, _choose_skewed(rng, product_ids)]:
            add_sale(sale_ts, agent_id, product_id)

    sale_ts = datetime(2024, 12, 31, 23, 50)
    for _ in range(500):
        sale_ts += timedelta(seconds=rng.choice([0.001, 1, 4, 5, 5, 5.000001]))
        sales[sale_ts, HOT_AGENT, HOT_PRODUCT] = (
            _maybe_choose_edge_case(rng, 2, [-1, -2], 0.2),
            90,
        )
    for delay in (timedelta(days=90), timedelta(days=90, microseconds=1), timedelta(0)):
        sales[datetime(2019, 1, 5) + delay, 1002, HOT_PRODUCT] = (
            -1 if delay else 1,
            80,
        )
    sales[datetime(2023, 5, 5), 1003, product_ids[4]] = (MAX_AMOUNT, MAX_AMOUNT)
    return [(*key, *amounts) for key, amounts in sales.items()]


def _make_roster(rng: Random) -> list[tuple]:
    first_names = [
        "Eva",
        "EVA ",
        " Eva",
        "Åsa",
        "Åsa",
        "Иван",
        "",
        " ",
        None,
        "N" * 100,
        "M" * 101,
    ]
    last_names = ["Berg", "berg  ", "", None, "L" * 27, "L" * 28, "Ek" + " " * 200]
    last_names += [f"Last{index}" for index in range(60)]
    unique_first_names = ["Solo ", "House", "User3", "First2", "Nolast"]
    people = [(name, None if name == "Nolast" else "Ek") for name in unique_first_names]
    people += [
        (_choose_skewed(rng, first_names), rng.choice(last_names)) for _ in range(400)
    ]
    return [
        (id_, *person)
        for id_, person in zip(_make_line_ids(len(people)), people, strict=True)
    ]


def _make_product_feed(rng: Random, products: list[tuple]) -> list[tuple]:
    skus = [
        *(product[1] for product in products[:30]),
        "Ab-1",
        " 007",
        "",
        None,
        "S" * 31,
    ]
    skus += [f"new-{index}" for index in range(30)] + ["NEW-1" + " " * 40]
    rows = []
    for line_id in _make_line_ids(900):
        effective_at = datetime(2021, 1, 1) + timedelta(days=rng.randrange(0, 1800, 3))
        rows.append(
            (
                line_id,
                _maybe_choose_edge_case(rng, effective_at, [None, *EDGE_TIMES], 0.1),
                _choose_skewed(rng, skus),
                _maybe_choose_edge_case(rng, "Desk", [None, "", "😀" * 100, "n" * 101]),
                _maybe_choose_edge_case(rng, "Red", [None, "null", "c" * 101], 0.2),
                _maybe_choose_edge_case(rng, None, ["24x60", "s" * 31], 0.2),
                rng.choice(FEED_AMOUNTS),
            )
        )
    return rows + [
        (-index, datetime(2022, 1, 1), *products[index][1:]) for index in range(40, 50)
    ]


def _make_target_feed(rng: Random, agents: list[tuple]) -> list[tuple]:
    agent_ids = [*(agent[0] for agent in agents[:15]), UNKNOWN_AGENT, None]
    start_dates = [
        *(date(year, 1, 1) for year in range(2020, 2028)),
        date(2024, 1, 2),
        date(2024, 2, 1),
    ]
    return [
        (
            id_,
            _choose_skewed(rng, agent_ids),
            rng.choice([*start_dates, None]),
            rng.choice(FEED_AMOUNTS),
        )
        for id_ in _make_line_ids(150)
    ]


def _make_sales_feed(rng: Random, sales: list[tuple]) -> list[tuple]:
    """Generate batches with invalid rows, random key conflicts and a long chain of conflicts."""
    base_ts = datetime(2026, 1, 5, 9)

    def make_line(offset_seconds: int) -> tuple:
        return (
            str(base_ts + timedelta(seconds=offset_seconds)),
            HOT_AGENT,
            HOT_PRODUCT,
            "2",
            "9.995",
        )

    batches = [[(text, *make_line(0)[1:])] for text in TIME_TEXTS]
    for index, text in enumerate(NUMBER_TEXTS):
        key = make_line(-index)[:3]
        batches.append([(*key, text, "1"), (*key, "1", text)])
    for ids in [
        (None, 2000),
        (1000, None),
        (UNKNOWN_AGENT, 1),
        (1000, UNKNOWN_PRODUCT),
    ]:
        batches.append([make_line(7), (make_line(8)[0], *ids, "1", "1")])
    batches += [
        [(str(sale[0]), *sale[1:3], "1", "1"), make_line(9)]
        for sale in rng.sample(sales, 8)
    ]
    batches += [
        [make_line(10 * rng.randrange(150)) for _ in range(3)] for _ in range(60)
    ]
    batches += [
        [make_line(9000 + offset), make_line(9001 + offset)] for offset in range(40)
    ]
    lines = [
        (batch_index, fields)
        for batch_index, batch in enumerate(batches)
        for fields in batch
    ]
    delays = [timedelta(microseconds=500), timedelta(hours=24), timedelta(days=40)]
    return [
        (line_id, BIGINT_OFFSET + batch_index, base_ts + rng.choice(delays), *fields)
        for line_id, (batch_index, fields) in zip(
            _make_line_ids(len(lines)), lines, strict=True
        )
    ]


def _make_corrections(rng: Random, sales: list[tuple]) -> list[tuple]:
    keys = [sale[:3] for sale in rng.sample(sales, 50)]
    keys += [(sale_ts, 1107, HOT_PRODUCT) for sale_ts in EDGE_TIMES]
    keys += [(None, 1000, 2000), (EDGE_TIMES[1], None, 2000)]
    keys += [(EDGE_TIMES[1], 1000, UNKNOWN_PRODUCT)]
    keys += [sale[:3] for sale in sales if sale[1] == UNKNOWN_AGENT][:6]
    rows = []
    for change_id in _make_line_ids(300):
        operation = _maybe_choose_edge_case(
            rng, rng.choice(["upsert", "upsert", "delete"]), ["DELETE", "", None]
        )
        amounts = (
            _maybe_choose_edge_case(rng, rng.randint(-2, 9), [None]),
            _maybe_choose_edge_case(rng, "7.5", [None]),
        )
        changed_at = datetime(2026, 1, 2, 0, 0, rng.randrange(4))
        rows.append(
            (change_id, changed_at, operation, *_choose_skewed(rng, keys), *amounts)
        )
    return rows


def _make_request_logs(
    rng: Random, agents: list[tuple]
) -> tuple[list[tuple], list[tuple]]:
    ip_addresses = [
        "192.0.2.1",
        None,
        "",
        "2001:DB8::1",
        "2001:db8::1",
        "192.0.2.2",
        "192.0.2.3",
    ]
    edge_case_names = [
        None,
        "",
        "nobody",
        " house",
        "x' OR '1'='1",
        "a'--",
        "or';",
        "'/*",
        "'fork band",
    ]
    edge_case_names += [
        "’ or 1",
        "%27",
        "'ſelect",
        "''" + "a" * 5000 + " UnIoN",
        "O'NEIL ",
    ]
    # DuckDB drops the dot when lowercasing İ, so that character is excluded from user names.
    edge_case_credentials = [*edge_case_names, "'İor", *["shared-token"] * 5]
    start_times = [
        datetime(2025, 12, 31, 23, 30),
        datetime(2025, 3, 9, 1, 40),
        datetime(2026, 1, 3),
    ]
    logins, views = [], []
    for request_id in _make_line_ids(900):
        window_minutes = rng.choice([50, 50, 900])
        login_ts = rng.choice(start_times) + timedelta(
            seconds=rng.randrange(0, 60 * window_minutes, 20)
        )
        *_, name, credential = _choose_skewed(rng, agents)
        name = _maybe_choose_edge_case(
            rng,
            _maybe_choose_edge_case(rng, name, [name.upper() + " "], 0.2),
            edge_case_names,
            0.1,
        )
        credential = _maybe_choose_edge_case(
            rng, credential, edge_case_credentials, 0.5
        )
        label = rng.choice([None, None, True, False])
        logins.append(
            (
                request_id,
                login_ts,
                _choose_skewed(rng, ip_addresses),
                name,
                credential,
                label,
            )
        )
        delay = timedelta(seconds=rng.choice([0, 0.0019, 20, 60, 60.000001, 3600]))
        view_ts = _maybe_choose_edge_case(rng, login_ts + delay, EDGE_TIMES, 0.1)
        views.append((request_id, view_ts, _choose_skewed(rng, ip_addresses), name))
    return logins, views
