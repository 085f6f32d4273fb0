"""Example inputs and expected outputs for the sales target and trend jobs."""

from tests.worked.example import Example


def sale(
    time: str, amount: int | str, agent_id: int = 1000, product_id: int = 2000
) -> tuple:
    return time, agent_id, product_id, 1, amount


# Cumulative days elapsed in 2024 at each month end, keyed by month (March onward).
LEAP_YEAR_DAYS = dict(
    enumerate([91, 121, 152, 182, 213, 244, 274, 305, 335, 366], start=3)
)

EXAMPLES = {
    "render_status_notices": Example(
        sales_agents=[
            (1000, "<%=Year%>", "O'B & Co", "a", "made-up"),
            (1001, "B", "B", "b", "made-up"),
        ],
        report_templates=[
            (
                "notice_green",
                "<%=FirstName%> <%=LastName%>: $<%=Sales%> <%=year%><%=Discount%> <%=Year",
            )
        ],
        result="""
            1000 | notice_green | &lt;%=Year%&gt; O'B &amp; Co: $1000.00 0.00% <%=Year
            1001 | notice_red   | -
        """,
    ),
    "latest_sale_per_agent": Example(
        agent_sales=[
            sale("2025-12-31 12:00", 5, product_id=2001),
            sale("2025-12-31 12:00", 6, product_id=7),
            sale("2025-12-30 23:59", 7, agent_id=1001),
            sale("2025-12-31 12:00:00.001", 8, agent_id=1002),
        ],
        result="""
            1000 | true  | 2025-12-31 12:00 | 7    | 1 | 6 | 0
            1001 | true  | 2025-12-30 23:59 | 2000 | 1 | 7 | 1
            1002 | false | -                | -    | - | - | -
            1003 | false | -                | -    | - | - | -
        """,
    ),
    "answer_dashboard_requests": Example(
        dashboard_requests=[
            *[(1, "2022-01-01", None, "EVA.berg ")] * 2,
            (2, "2021-12-31 23:59:59.999999", None, "eva.berg"),
            (3, "2022-01-01", None, "åsa"),
            (4, "2024-01-01", None, "asa"),
            (5, "2024-01-01", None, None),
        ],
        result="""
            1 | ok           | 1000 | 2 | 2022-01-01 | 1000 | -   | 900 | -
            2 | ok           | 1000 | 1 | 2021-01-01 | 1000 | 900 | 0   | 10
            3 | no_period    | 1002 | 0 | -          | -    | -   | -   | -
            4 | unknown_user | -    | 0 | -          | -    | -   | -   | -
            5 | anonymous    | -    | 0 | -          | -    | -   | -   | -
        """,
    ),
    "figures_as_viewed": Example(
        dashboard_requests=[
            (1, "2025-06-01 11:59:59.999", None, "eva.berg"),
            (2, "2025-06-01 12:00", None, "eva.berg"),
            (3, "2022-01-01", None, "eva.lind"),
            (4, "2022-07-01", None, "eva.lind"),
            (5, "2022-07-01", None, "bo"),
        ],
        result="""
            1 | 1000 | 2023-01-01 | 1000 | 500  | 0   | red
            2 | 1000 | 2023-01-01 | 1000 | 1000 | 0   | green
            3 | 1001 | 2021-01-01 | 500  | -    | -   | red
            4 | 1001 | 2021-01-01 | 500  | 110  | -10 | red
        """,
    ),
    "roll_targets_forward": Example(
        sales_targets=[
            (1, "2023-01-01", "39.99"),
            (1, "2026-01-01", -10),
            (2, "2028-01-01", 5),
        ],
        result="""
            1 | 2023-01-01 | 39.99 | false
            1 | 2024-01-01 | 41    | true
            1 | 2025-01-01 | 43    | true
            1 | 2026-01-01 | -10   | false
            1 | 2027-01-01 | -11   | true
            2 | 2028-01-01 | 5     | false
        """,
    ),
    "target_pacing": Example(
        sales_targets=[(1000, "2024-01-01", 366)],
        agent_sales=[
            *(sale("2024-01-01", 31), sale("2024-02-29 23:59", "28.99")),
            sale("2025-01-01", 999),
        ],
        result="""
            1000 | 2024-01-01 | 1 | 31    | 31    | 31 | true
            1000 | 2024-01-01 | 2 | 28.99 | 59.99 | 60 | false
        """
        + "\n".join(
            f"1000 | 2024-01-01 | {month} | 0 | 59.99 | {days} | false"
            for month, days in LEAP_YEAR_DAYS.items()
        ),
    ),
    "target_reached_at": Example(
        sales_targets=[
            (1000, "2021-01-01", 100),
            (1000, "2022-01-01", 100),
            (7, "2021-01-01", 0),
        ],
        agent_sales=[
            *(
                sale("2021-01-01", 90),
                sale("2021-02-01", 10),
                sale("2021-03-01", "-0.01"),
            ),
            *(sale("2022-01-01", 150), sale("2022-01-01", -70, product_id=9)),
            sale("2024-01-01", 20),
        ],
        result="""
            1000 | 2021-01-01 | 2021-01-01 | 2021-02-01 | true
            1000 | 2022-01-01 | 2024-01-01 | 2024-01-01 | false
            7    | 2021-01-01 | -          | -          | false
        """,
    ),
    "attainment_leaderboard": Example(
        sales_targets=[
            (agent_id, "2025-01-01", 1000) for agent_id in (7, 1000, 1001, 1002)
        ]
        + [(1003, "2025-01-01", 0)],
        agent_sales=[
            sale("2025-05-05", "499.95"),
            sale("2025-05-05", "500.04", agent_id=1001),
        ],
        result="""
            2025-01-01 | 1000 | 50 | 1 | 3 | 1
            2025-01-01 | 1001 | 50 | 1 | 3 | 1
            2025-01-01 | 1002 | 0  | 3 | 3 | 7
        """,
    ),
    "status_transitions": Example(result="""
            2021-01-01 | none   | orange | 1 | 1/2
            2021-01-01 | none   | red    | 1 | 1/2
            2022-01-01 | orange | red    | 1 | 1
            2023-01-01 | red    | green  | 1 | 1/2
            2023-01-01 | red    | red    | 1 | 1/2
            2023-01-01 | none   | red    | 1 | 1
        """),
    "carry_over_shortfall": Example(result="""
            1000 | 2021-01-01 | 0   | 1000 | 100    | orange
            1000 | 2022-01-01 | 100 | 1100 | 1100   | red
            1000 | 2023-01-01 | 500 | 1500 | 500    | red
            1001 | 2021-01-01 | 0   | 500  | 390    | red
            1001 | 2023-01-01 | 250 | 750  | 549.99 | red
            1002 | 2023-01-01 | 0   | 100  | 100    | red
        """),
    "monthly_growth": Example(
        agent_sales=[
            *(
                sale("2024-01-31 23:59", 30),
                sale("2024-12-01", -5),
                sale("2025-01-01", 40),
            ),
            *(sale("2025-02-01", 50), sale("2025-04-01", 1)),
        ],
        result="""
            1000 | 2024-01-01 | 30 | 0  | 0  | -  | -
            1000 | 2024-12-01 | -5 | 0  | 0  | -  | -
            1000 | 2025-01-01 | 40 | -5 | 30 | -  | 100/3
            1000 | 2025-02-01 | 50 | 40 | 0  | 25 | -
            1000 | 2025-04-01 | 1  | 0  | 0  | -  | -
        """,
    ),
    "trailing_sales": Example(
        agent_sales=[
            *(
                sale("2023-01-01", 100),
                sale("2023-01-30 23:59", 80),
                sale("2023-01-31", 60),
            ),
            *(
                sale("2023-12-31", 40),
                sale("2024-01-01", 20),
                sale("2024-01-02", 9, product_id=9),
            ),
        ],
        result="""
            1000 | 2023-01-01 | 100 | 100 | 100 | 0  | 0
            1000 | 2023-01-30 | 80  | 180 | 180 | 10 | 10
            1000 | 2023-01-31 | 60  | 140 | 240 | 30 | 20
            1000 | 2023-12-31 | 40  | 40  | 280 | 60 | 30
            1000 | 2024-01-01 | 20  | 60  | 200 | 70 | 50
        """,
    ),
    "agent_cohorts": Example(
        agent_sales=[
            *(sale("2023-10-01", 1), sale("2024-04-01", 2), sale("2024-06-30", 4)),
            sale("2023-12-31 23:59:59.999", 8, agent_id=7),
            ("2020-01-01", 7, 2000, -1, 16),
        ],
        result="""
            2023-10-01 | 0 | 2 | 2 | 9 | 1
            2023-10-01 | 2 | 2 | 1 | 6 | 1/2
        """,
    ),
}
