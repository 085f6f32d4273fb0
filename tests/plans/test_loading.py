"""What the loads write, and what happens when they are stopped or repeated."""

from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyboard import Store
from tallyboard.housekeeping import tidy_warehouse
from tallyboard.plans.loading.agents import load_agents, onboard_agents
from tallyboard.plans.loading.batches import commit_sales_batches
from tallyboard.plans.loading.corrections import apply_sale_corrections
from tallyboard.plans.loading.inserting import insert_rows, insert_select
from tallyboard.plans.loading.intake import RejectedLinesError, quarantine_of
from tallyboard.plans.loading.products import load_products, upsert_products
from tallyboard.plans.loading.sales import load_sales
from tallyboard.plans.loading.targets import load_targets, merge_targets
from tallyboard.plans.quality.stored import BrokenRulesError
from tallyboard.schema import (
    AGENTS,
    CORRECTIONS,
    PRODUCT_FEED,
    PRODUCTS,
    ROSTER,
    SALES,
    SALES_FEED,
    TARGET_FEED,
    TARGETS,
    days_in_year,
)
from tallyboard.specs import expand_includes, load_spec_sql
from tests.support.compare import (
    assert_matches_sql,
    collect_dicts,
    collect_sorted_tuples,
)
from tests.support.plans import count_files_read
from tests.support.tables import deliver

_SALE_COLUMNS = "sale_ts, agent_id, product_id, quantity, unit_price"
_ACCOUNT_COLUMNS = "agent_id, first_name, last_name, user_name"

# Each load with its table and feed, then SQL for the table afterwards and for the rejected lines.
LOAD_CASES = [
    (
        load_agents,
        AGENTS,
        ROSTER,
        f"SELECT {_ACCOUNT_COLUMNS} FROM report JOIN agent_roster USING (line_id) WHERE outcome = 'loaded'",
        "FROM report WHERE outcome <> 'loaded'",
    ),
    (
        onboard_agents,
        AGENTS,
        ROSTER,
        f"""SELECT {_ACCOUNT_COLUMNS} FROM report JOIN agent_roster USING (line_id) WHERE outcome = 'added'
            UNION ALL SELECT {_ACCOUNT_COLUMNS} FROM sales_agents""",
        "FROM report WHERE outcome <> 'added'",
    ),
    (
        load_products,
        PRODUCTS,
        PRODUCT_FEED,
        """SELECT product_id, r.sku, product_name, color, product_size, r.list_price
           FROM report r JOIN product_feed USING (line_id) WHERE outcome = 'loaded'""",
        "FROM report WHERE outcome <> 'loaded'",
    ),
    (
        upsert_products,
        PRODUCTS,
        PRODUCT_FEED,
        "SELECT * EXCLUDE (merge_result) FROM report",
        """SELECT line_id, if(effective_at IS NULL, 'missing', fault) AS outcome
           FROM ${catalogue_lines} WHERE outcome IS NOT NULL""",
    ),
    (
        load_targets,
        TARGETS,
        TARGET_FEED,
        """SELECT * EXCLUDE (line_id, outcome) FROM report WHERE outcome = 'loaded'
           UNION ALL FROM sales_targets""",
        "FROM report WHERE outcome <> 'loaded'",
    ),
    (
        merge_targets,
        TARGETS,
        TARGET_FEED,
        "SELECT * EXCLUDE (old_amount, merge_result) FROM report",
        "SELECT line_id, fault AS outcome FROM ${target_lines} WHERE fault IS NOT NULL",
    ),
    (
        load_sales,
        SALES,
        SALES_FEED,
        f"SELECT {_SALE_COLUMNS} FROM report WHERE outcome = 'loaded' UNION ALL FROM agent_sales",
        "FROM report WHERE outcome <> 'loaded'",
    ),
    (
        commit_sales_batches,
        SALES,
        SALES_FEED,
        f"""SELECT {_SALE_COLUMNS} FROM report JOIN ${{till_lines}} USING (batch_id)
            WHERE outcome = 'committed' UNION ALL FROM agent_sales""",
        "FROM report JOIN sales_feed USING (batch_id) WHERE outcome <> 'committed'",
    ),
    (
        apply_sale_corrections,
        SALES,
        CORRECTIONS,
        f"SELECT {_SALE_COLUMNS} FROM report",
        """SELECT change_id, CASE
               WHEN coalesce(change_kind, '') NOT IN ('upsert', 'delete') THEN 'unknown_kind'
               WHEN sale_ts IS NULL OR agent_id + product_id IS NULL THEN 'missing'
               WHEN change_kind = 'delete' THEN NULL
               WHEN quantity + unit_price IS NULL THEN 'missing'
               WHEN agent_id NOT IN (SELECT agent_id FROM sales_agents) THEN 'unknown_agent'
               WHEN product_id NOT IN (SELECT product_id FROM products) THEN 'unknown_product'
           END AS outcome FROM sale_corrections WHERE outcome IS NOT NULL""",
    ),
]


@pytest.mark.parametrize(
    ("load", "table", "feed", "table_sql", "rejected_sql"),
    LOAD_CASES,
    ids=[load.__name__ for load, *_ in LOAD_CASES],
)
def test_a_load_that_is_stopped_restarted_and_repeated_writes_each_row_once(
    spark,
    awkward,
    warehouse_on,
    stop_before,
    load,
    table,
    feed,
    table_sql,
    rejected_sql,
):
    folders = warehouse_on(awkward)
    store = Store(spark, folders)

    def assert_holds(written, sql: str) -> None:
        statement = expand_includes(f"WITH report AS ${{{load.__name__}}} {sql}")
        rows = Store(spark, folders).read(written).drop("credential")
        assert assert_matches_sql(rows, statement, awkward) > 0

    stop_before(table.name)
    with pytest.raises(InterruptedError):
        load(spark, folders)
    assert not store.open(table).written

    rejected = f"{feed.name} f JOIN ({rejected_sql}) USING ({feed.key[0]})"
    for _ in range(2):
        report = load(spark, folders)
        assert_holds(table, table_sql)
        assert_holds(
            quarantine_of(feed), f"SELECT DISTINCT f.*, outcome FROM {rejected}"
        )
    if "outcome" in report.columns:
        assert_matches_sql(report, load_spec_sql(load.__name__), awkward)


def test_lines_are_loaded_anew_once_the_whole_table_has_been_replaced(spark, shop_with):
    folders = shop_with(target_feed=[(1, 1000, "2030-01-01", 5)])
    load_targets(spark, folders)
    Store(spark, folders).open(TARGETS).clear()
    load_targets(spark, folders)
    assert Store(spark, folders).read(TARGETS).count() == 1


def test_one_correction_rewrites_one_day_and_a_year_reads_its_own_folders(
    spark, shop_with
):
    days = ["2021-05-04", "2021-05-05", "2023-05-04", "2023-05-05"]
    folders = shop_with(agent_sales=[(day, 1000, 2000, 1, 1) for day in days])
    apply_sale_corrections(spark, folders)
    table = Path(folders.warehouse, SALES.name)
    before = set(table.rglob("*.parquet"))
    deliver(
        folders.source,
        CORRECTIONS,
        [(1, "2026-01-01", "upsert", days[3], 1000, 2000, 7, 1)],
    )
    assert sorted(
        row[3] for row in collect_sorted_tuples(apply_sale_corrections(spark, folders))
    ) == [1, 1, 1, 7]
    (written,) = set(table.rglob("*.parquet")) - before
    assert pq.read_metadata(written).num_rows == 1

    year = Store(spark, folders).read(SALES, days_in_year(2021))
    assert count_files_read(year, SALES.name) == year.count() == 2


@pytest.mark.parametrize("load", [load_agents, load_products, load_targets, load_sales])
def test_a_strict_load_writes_nothing_if_a_line_is_rejected(
    spark, awkward, warehouse_on, load
):
    folders = warehouse_on(awkward)
    with pytest.raises(RejectedLinesError) as refusal:
        load(spark, folders, strict=True)
    assert refusal.value.counts["missing"] > 0
    assert not Path(folders.warehouse).exists()


def test_a_line_leaves_the_quarantine_once_it_passes(spark, shop_with):
    folders = shop_with(
        target_feed=[(1, 1004, "2026-01-01", 5)], agent_roster=[(1, "Cy", "Orm")]
    )
    assert load_targets(spark, folders).first().outcome == "unknown_agent"
    onboard_agents(spark, folders)
    assert load_targets(spark, folders, strict=True).first().outcome == "loaded"
    store = Store(spark, folders)
    assert store.read(quarantine_of(TARGET_FEED)).isEmpty()

    targets = collect_sorted_tuples(store.read(TARGETS))
    unused = tidy_warehouse(spark, folders).filter(F.col("table_name") == TARGETS.name)
    assert unused.count() == 2
    assert collect_sorted_tuples(store.read(TARGETS)) == targets


def test_a_roster_may_grow_between_runs(spark, shop_with):
    folders = shop_with(agent_roster=[(5, "Cy", "Orm")])
    onboard_agents(spark, folders)
    deliver(folders.source, ROSTER, [(1, "Cy", "Ås")])
    assert collect_sorted_tuples(onboard_agents(spark, folders)) == [
        (1, "added", 1005, "cy.ås"),
        (5, "added", 1004, "cy"),
    ]
    credentials = [
        agent["credential"]
        for agent in collect_dicts(Store(spark, folders).read(AGENTS))
    ]
    assert len(set(credentials) - {None}) == len(credentials) == 6


def test_inserted_values_are_converted_and_numbered(spark, shop_with):
    folders = shop_with()
    values = "VALUES ('B', 'Bin', '1.005'), ('A', 'Axe', '7') AS t (sku, product_name, list_price)"
    assert collect_sorted_tuples(
        insert_select(spark, folders, table="products", statement=values)
    ) == [
        (2003, "A", "Axe", None, None, 7),
        (2004, "B", "Bin", None, None, Decimal("1.01")),
    ]
    assert Store(spark, folders).read(PRODUCTS).count() == 5


def test_an_omitted_sale_time_is_the_clock_in_whole_milliseconds(spark, shop_with):
    sale = spark.sql(
        "VALUES (1000, 2000, 1, 1) AS t (agent_id, product_id, quantity, unit_price)"
    )
    (now,) = spark.sql("SELECT localtimestamp()").first()
    (stored,) = collect_dicts(insert_rows(Store(spark, shop_with()), SALES, sale))
    assert abs(stored["sale_ts"] - now) < timedelta(minutes=5)
    assert stored["sale_ts"].microsecond % 1000 == 0


@pytest.mark.parametrize(
    ("table", "values", "rules"),
    [
        (
            TARGETS,
            "(1003, '2030-01-01', '1'), (1000, '2021-01-01', 'x'), (7, '2030-01-02', '1')",
            "check(starts_on_new_year) foreign_key(agent_id) not_null(target_amount) primary_key",
        ),
        (
            AGENTS,
            "(1, repeat('x', 101), 'Ek', 'BO ', 'made-up')",
            "unique(user_name) width(first_name)",
        ),
        (
            SALES,
            "(NULL, 1000, 2000, 1, 1), ('2021-01-01 00:00:00.0004', 1000, 2000, 1, 1)",
            "not_null(sale_ts) primary_key",
        ),
    ],
    ids=["targets", "agents", "sales"],
)
def test_one_broken_rule_refuses_a_whole_insert(spark, shop_with, table, values, rules):
    store = Store(spark, shop_with())
    with pytest.raises(BrokenRulesError) as refusal:
        insert_rows(store, table, spark.sql(f"VALUES {values}").toDF(*table.columns))
    assert [
        finding.split()[-1] for finding in str(refusal.value).split("; ")
    ] == rules.split()
    assert not store.open(table).written
