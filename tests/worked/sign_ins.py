"""Example inputs and expected outputs for login jobs. All credentials and attacks are synthetic."""

from tests.worked.example import Example


def form(
    request_id: int, user_name, credential, time="12:00", client_address=None
) -> tuple:
    return request_id, f"2026-01-01 {time}", client_address, user_name, credential, None


def make_accounts(*credentials: str) -> list[tuple]:
    return [
        (1000 + n, "A", "B", f"user{n}", token) for n, token in enumerate(credentials)
    ]


EXAMPLES = {
    "match_accounts": Example(
        login_requests=[
            *[form(1, "ÅSA ", "token-1002")] * 2,
            form(2, "asa", "token-1002"),
            form(3, " bo", "token-1003"),
            form(4, "bo", "token-1003 "),
            form(5, "bo", "' OR ''='"),
            form(6, "bo", None),
        ],
        result="1 | true | 1002 | åsa\n"
        + "\n".join(f"{n} | false | - | -" for n in range(2, 7)),
    ),
    "shared_credentials": Example(
        sales_agents=make_accounts("same", "same", "Same", "own"),
        login_requests=[
            *[form(1, "USER0", "own")] * 2,
            form(2, "nobody", "Same"),
            form(3, "user1", "same"),
        ],
        result="""
            1000 | 1000 | 2 | 0
            1001 | 1000 | 2 | 0
            1003 | 1003 | 1 | 1
        """,
    ),
    "flag_tampered_logins": Example(
        sales_agents=[(1, "D'or", "Ek", "d'or", "made-up")],
        login_requests=[
            *[form(1, "D'OR ", "d'or")] * 2,
            form(2, "or; -- 'order", "x" * 9000 + "'';/*"),
            form(3, "’ or 1", None),
        ],
        result="""
            1 | user_name  | 1 | false | false | true  | known_name
            1 | credential | 1 | false | false | true  | tampered
            2 | user_name  | 1 | false | false | false | stray_quote
            2 | credential | 2 | true  | true  | false | tampered
        """,
    ),
    "logins_after_failures": Example(
        login_requests=[
            form(1, "bo", "wrong", "11:49:59.999999", "z"),
            *[form(2, "BO", None, "11:50", "a")] * 2,
            *(
                form(n, "bo ", "wrong", "11:55", [None, "b"][n % 2])
                for n in range(3, 7)
            ),
            form(7, "bo", "token-1003", "12:00"),
            form(8, "bo", "token-1003", "12:00:00.000001"),
            form(9, "bo", "wrong", "12:00:00.000001"),
        ],
        result="7 | 2026-01-01 12:00 | 1003 | 5 | 2 | 2026-01-01 11:50",
    ),
    "views_without_sign_in": Example(
        login_requests=[
            form(1, "bo", "token-1003", "10:00"),
            form(2, "åsa", "wrong", "10:00"),
        ],
        dashboard_requests=[
            (n, f"2026-01-01 {time}", None, user_name)
            for n, (time, user_name) in enumerate(
                [("10:00", "bo"), ("10:59", "bo"), ("11:58", "bo"), ("12:58", "BO")]
                + [("10:01", "åsa"), ("10:01", "cy"), ("10:01", None)]
            )
        ],
        result="""
            3 | 2026-01-01 12:58 | bo  | 2026-01-01 10:00 | 1003 | expired
            4 | 2026-01-01 10:01 | åsa | -                | 1002 | never_signed_in
            5 | 2026-01-01 10:01 | cy  | -                | -    | unknown_user
        """,
    ),
    "trace_account_exposure": Example(
        sales_agents=make_accounts("same", "same", "own", "safe"),
        agent_sales=[
            ("2026-01-01 13:00", 1000, 2000, -1, 1),
            ("2026-01-01 13:00", 1000, 9, 1, 1),
            ("2026-01-01 13:01", 1000, 2000, 1, 1),
            ("2020-01-01", 1001, 2000, 1, 1),
        ],
        login_requests=[
            *[form(1, "user0", "same", "08:00", "tamperer")] * 2,
            form(2, "user1", "' or 1", "09:00", "tamperer"),
            *(form(10 + n, "user2", "guess", f"10:0{n}", "guesser") for n in range(10)),
            *(
                form(20 + n, "user3", "typo", f"10:{n + 1:02}", "office")
                for n in range(10)
            ),
            form(30, "user3", "' or 1"),
        ],
        dashboard_requests=[(1, "2026-01-01 13:00", "guesser", "USER0")],
        result="""
            1000 | entered         | 2 | 0  | 2026-01-01 08:00 | 2026-01-01 13:00 | 1
            1001 | same_credential | 0 | 1  | -                | -                | 0
            1002 | tried           | 0 | 10 | -                | -                | 0
        """,
    ),
}
