"""Volume tests for generating recommendations for many agents."""

from tallyboard.plans.models import recommendations
from tests.support.plans import build_cluster_like_session
from tests.support.volumes import max_rows_per_task, generate_sales


def test_company_ranking_join_is_distributed_across_tasks(
    spark, shop_with, monkeypatch
):
    original_read_rankings = recommendations._read_rankings
    candidate_dfs = []

    def read_rankings_spy(*args):
        candidate_dfs.append(original_read_rankings(*args))
        return candidate_dfs[-1]

    monkeypatch.setattr(recommendations, "_read_rankings", read_rankings_spy)
    session = build_cluster_like_session(spark)
    # The agent side is small until it is joined to the ranking, so AQE does not detect the skew.
    session.conf.unset("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes")
    monkeypatch.setattr("tallyboard.operators.spread.ROWS_PER_TASK", 150)
    folders = shop_with(agent_sales=generate_sales(600, agents=600, products=3))
    assert recommendations.recommend_products(session, folders).count() == 1200
    assert max_rows_per_task(candidate_dfs[0]) < candidate_dfs[0].count() / 3
