"""Volume tests for small loads and corrections against a large sales table."""

from tallyboard import Store
from tallyboard.plans.loading.corrections import merge_corrections
from tallyboard.plans.loading.sales import load_sales
from tallyboard.schema import SALES
from tests.support.compare import collect_sorted_tuples
from tests.support.plans import build_cluster_like_session
from tests.support.volumes import generate_sales, record_sales_shuffles


def test_load_and_correction_do_not_shuffle_unaffected_sales(
    spark, shop_with, monkeypatch
):
    sales = generate_sales(3000)
    folders = shop_with(
        agent_sales=sales,
        sales_feed=[(1, 1, "2026-01-01", "2023-05-05 00:00:00", 1000, 2000, "1", "90")],
        sale_corrections=[(1, "2026-01-01", "delete", *sales[1])],
    )
    session = build_cluster_like_session(spark)
    shuffle_sizes = record_sales_shuffles(monkeypatch)
    temp_folders = Store(session, folders.source).folders
    assert collect_sorted_tuples(
        load_sales(session, temp_folders).select("outcome")
    ) == [("duplicate",)]
    merge_corrections(Store(session, temp_folders))
    assert Store(session, temp_folders).read(SALES).count() == 2999
    assert max(shuffle_sizes) < 100
