"""Tests for record linkage between rosters and agents. All names and misspellings are fictional."""

from random import Random

from tallyboard.plans.loading.linking import link_branch_roster, link_roster_to_agents
from tests.support.compare import connect_duckdb, collect_sorted_tuples

LONG_NAME = "abcdefg" * 400


def collect_agent_matches(spark, folders, **options) -> dict[int, tuple]:
    matches_df = link_roster_to_agents(spark, folders, **options)
    return {
        row[0]: row[1:]
        for row in collect_sorted_tuples(
            matches_df.select("line_id", "agent_id", "match_kind")
        )
    }


def make_accounts(names: list[tuple]) -> list[tuple]:
    return [
        (agent_id, *name, f"user{agent_id}", "made-up")
        for agent_id, name in enumerate(names)
    ]


def test_classifies_each_kind_of_spelling_variant(spark, shop_with):
    agent_names = [
        ("Åsa", "Sjöholm"),
        ("Ivan", "Zhukov"),
        ("Asa", "Sjoholm"),
        ("Bo", LONG_NAME),
    ]
    cases = {
        (" ASA", "sjoholm "): (2, "same_name"),
        ("Åsa", "Sjø-holm"): (0, "respelled"),
        ("Иван", "Жуков"): (1, "respelled"),
        ("Иван", "Жукв"): (1, "missing_letter"),
        ("Ivan", "Zhukova"): (1, "extra_letter"),
        ("Vian", "Zhukov"): (1, "swapped_letters"),
        ("Bo", LONG_NAME[:-1] + "x"): (3, "wrong_letter"),
        ("Evan", "Zhukof"): None,
        ("Ivan", None): None,
        ("", ""): None,
    }
    roster = [(line_id, *name) for line_id, name in enumerate(cases)]
    matches = collect_agent_matches(
        spark, shop_with(sales_agents=make_accounts(agent_names), agent_roster=roster)
    )
    assert [matches.get(line_id) for line_id in range(len(cases))] == list(
        cases.values()
    )


def test_digraphs_and_greek_transliterations_match_in_both_directions(spark, shop_with):
    pairs = [
        ("Björn Sjöberg", "Bjoern Sjoeberg"),
        ("Aasa Lindstroem", "A\u030asa Lindström"),
        ("Jürgen Müller", "JUERGEN MUELLER"),
        ("Nikos Papas", "Νίκος Παπάς"),
        ("ΛΟΥΚΆΣ ΔΉΜΟΥ", "Loukas Dimou"),
    ]
    folders = shop_with(
        sales_agents=make_accounts([agent_name.split() for agent_name, _ in pairs]),
        agent_roster=[
            (line_id, *roster_name.split())
            for line_id, (_, roster_name) in enumerate(pairs)
        ],
    )
    assert collect_agent_matches(spark, folders) == {
        line_id: (line_id, "respelled") for line_id in range(5)
    }


def test_confidence_is_split_across_candidates_with_same_name(spark, shop_with):
    agent_names = [("Eva", "Berg"), ("Eva", "Berg"), ("Éva", "Berg"), ("Rurik", "Holm")]
    roster = [(0, "Eva", "Berg"), (1, "Èva", "Berg"), (2, "Rurik", "Holm")]
    folders = shop_with(sales_agents=make_accounts(agent_names), agent_roster=roster)
    matches_df = link_roster_to_agents(spark, folders)
    actual = collect_sorted_tuples(
        matches_df.select("line_id", "agent_id", "candidate_count", "confidence")
    )
    assert actual == [(0, 0, 2, 1 / 2), (1, 0, 3, 1 / 3), (2, 3, 1, 1)]


def test_fuzzy_match_is_rejected_when_distinct_agents_are_one_edit_apart(
    spark, shop_with
):
    agent_names = [("Eva", f"{letter}erg") for letter in "BFHK"] + [("Rurik", "Holm")]
    roster = [
        (0, "Eva", "Merg"),
        (1, "Rurik", "Halm"),
        (2, "Ola", "Ek"),
        (3, "Siv", "Ek"),
    ]
    folders = shop_with(sales_agents=make_accounts(agent_names), agent_roster=roster)
    assert collect_agent_matches(spark, folders) == {1: (4, "wrong_letter")}
    assert collect_agent_matches(spark, folders, min_confidence=0).keys() == {0, 1}


def test_fuzzy_matching_has_high_recall_and_precision(spark, medium, shop_with):
    names = (
        connect_duckdb(medium)
        .sql("SELECT first_name, last_name FROM sales_agents")
        .fetchall()
    )
    agent_names = names[::2]
    unknown_names = names[1::2]
    rng = Random(1)

    def drop_random_char(name: str) -> str:
        index = rng.randrange(len(name))
        return name[:index] + name[index + 1 :]

    roster_names = [
        (first, drop_random_char(last)) for first, last in agent_names
    ] + unknown_names
    roster = [(line_id, *name) for line_id, name in enumerate(roster_names)]
    matches = collect_agent_matches(
        spark, shop_with(sales_agents=make_accounts(agent_names), agent_roster=roster)
    )
    true_positives = sum(
        line_id == agent_id for line_id, (agent_id, _) in matches.items()
    )
    assert true_positives >= 0.97 * len(agent_names) and true_positives >= 0.97 * len(
        matches
    )


def test_branch_roster_linking_uses_company_transliteration_rules(spark, shop_with):
    folders = shop_with(
        sales_agents=make_accounts(
            [("Jurij", "Cehov"), ("Yuriy", "Zhukov"), ("Dušan", "Đurić")]
        ),
        letter_spellings=[
            *[("ю", "ju", "yu"), ("й", "j", "y"), ("ч", "c", "ch"), ("х", "h", "kh")],
            *[("ж", "z", "zh"), ("š", "s", "sh"), ("đ", "d", "dj"), ("ь", "", "")],
        ],
        branch_roster=[
            (0, "ЮРИЙ", "Чеховь"),
            (1, "Юрии\u0306", "Жуков"),
            (2, "Dushan", "Djuric"),
        ],
    )
    matches_df = link_branch_roster(spark, folders).select(
        "line_id", "agent_id", "match_kind"
    )
    assert collect_sorted_tuples(matches_df) == [
        (line_id, line_id, "respelled") for line_id in range(3)
    ]


def test_sample_branch_roster_match_rate_is_in_expected_range(spark, medium):
    ((row_count,),) = (
        connect_duckdb(medium).sql("SELECT count(*) FROM branch_roster").fetchall()
    )
    assert row_count / 2 < link_branch_roster(spark, medium).count() < 0.8 * row_count
