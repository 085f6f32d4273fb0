"""Consistency tests for jobs that compute the same metrics in different ways."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyboard.plans.dashboard.figures import sales_dashboard
from tallyboard.plans.dashboard.upkeep import publish_priced_sales, reconcile_dashboard
from tallyboard.plans.products.mix import price_volume_bridge, product_mix_cube
from tallyboard.plans.trends.company import calendar_rollup
from tests.support.compare import collect_sorted_tuples


def test_periods_have_no_gaps_or_overlaps(spark, awkward):
    next_start = F.lead("from_date").over(
        Window.partitionBy("agent_id").orderBy("from_date")
    )
    periods = sales_dashboard(spark, awkward).withColumn("next_start", next_start)
    assert periods.filter("to_date != next_start").isEmpty()


def test_published_sales_totals_match_dashboard(spark, awkward):
    dashboard = sales_dashboard(spark, awkward)
    totals = (
        publish_priced_sales(spark, awkward)
        .groupBy("agent_id", "from_date")
        .sum("net_amount")
    )
    joined_df = dashboard.join(totals, ["agent_id", "from_date"], "left")
    assert joined_df.filter(~F.equal_null("sales", "sum(net_amount)")).isEmpty()


def test_covered_sales_totals_match_dashboard(spark, small):
    covered_df = reconcile_dashboard(spark, small).filter(
        "coverage IN ('own_year', 'carried')"
    )
    dashboard_totals = (
        sales_dashboard(spark, small).groupBy("agent_id").sum("sales").dropna()
    )
    assert collect_sorted_tuples(
        covered_df.groupBy("agent_id").sum("amount")
    ) == collect_sorted_tuples(dashboard_totals)


def test_yearly_sales_match_across_reports(spark, small):
    calendar = calendar_rollup(spark, small).filter("length(period_label) = 4")
    cube = product_mix_cube(spark, small).filter("grouped_by = 'y--'")
    bridge = (
        price_volume_bridge(spark, small)
        .groupBy("sale_year")
        .agg(F.expr("sum(sales) sales"))
    )
    yearly_sales = collect_sorted_tuples(
        calendar.selectExpr("int(period_label)", "sales")
    )
    assert (
        yearly_sales
        == collect_sorted_tuples(cube.select("sale_year", "sales"))
        == collect_sorted_tuples(bridge.filter("sales != 0"))
    )
