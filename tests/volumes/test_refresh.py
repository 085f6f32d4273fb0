"""Volume tests for refreshing a low-volume agent's metrics alongside a high-volume agent."""

from tallyboard.plans.dashboard.upkeep import refresh_dashboard
from tallyboard.schema import PRODUCTS, SALES
from tests.support.compare import collect_sorted_tuples
from tests.support.plans import build_cluster_like_session
from tests.support.tables import deliver
from tests.support.volumes import generate_sales, record_sales_shuffles


def test_refresh_does_not_shuffle_sales_of_unchanged_agents(
    spark, shop_with, monkeypatch
):
    folders = shop_with(agent_sales=generate_sales(3000))
    refresh_dashboard(spark, folders)
    deliver(folders.source, PRODUCTS, [(2003, "00000004", "Lamp", None, None, "30")])
    deliver(folders.source, SALES, [("2023-06-01", 1002, 2003, 1, "25")])
    shuffle_sizes = record_sales_shuffles(monkeypatch)
    changed_df = refresh_dashboard(build_cluster_like_session(spark), folders).filter(
        "refresh_result != 'same'"
    )
    assert collect_sorted_tuples(changed_df.select("agent_id", "sales")) == [(1002, 25)]
    assert max(shuffle_sizes) < 100
