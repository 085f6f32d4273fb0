"""Sample dataset of four agents and nine sales covering the dashboard's edge cases.

All people and credentials are synthetic test data.
"""

SHOP = dict(
    sales_agents=[
        (1000, "Eva", "Berg", "eva.berg", "token-1000"),
        (1001, "Eva", "Lind", "eva.lind", "token-1001"),
        (1002, "Åsa", "Holm", "åsa", "token-1002"),
        (1003, "Bo", "Ek", "bo", "token-1003"),
    ],
    products=[
        (2000, "00000001", "Desk", None, None, "100"),
        (2001, "00000002", "A&B <x> & <y>", "None", "24x60", "50"),
        (2002, "00000003", "Sample", None, None, "0"),
    ],
    sales_targets=[
        (1000, "2021-01-01", "1000"),
        (1000, "2022-01-01", "1000"),
        (1000, "2023-01-01", "1000"),
        (1001, "2021-01-01", "500"),
        (1001, "2023-01-01", "500"),
        (1002, "2023-01-01", "100"),
    ],
    agent_sales=[
        (
            "2020-12-31 23:59:59.999",
            1000,
            2000,
            1,
            "100",
        ),  # before the first target period
        ("2021-01-01 00:00:00", 1000, 2000, 10, "90"),  # exactly 90% of the target
        ("2023-01-01 00:00:00", 1000, 2000, 5, "100"),  # on a period boundary
        ("2025-06-01 12:00:00", 1000, 2001, 10, "50"),  # the last period is open-ended
        (
            "2022-06-01 12:00:00",
            1001,
            2001,
            2,
            "55",
        ),  # in a year with no target row, above list price
        ("2023-03-01 12:00:00", 1001, 2000, 3, "66.67"),
        (
            "2099-12-31 00:00:00",
            1001,
            2000,
            1,
            "100",
        ),  # exactly on the sentinel end date
        (
            "2023-05-05 12:00:00",
            1002,
            2002,
            1,
            "0",
        ),  # zero list price, so no basis for a discount
        ("2023-05-05 12:00:00", 1003, 2000, 1, "100"),  # by an agent without targets
    ],
)
