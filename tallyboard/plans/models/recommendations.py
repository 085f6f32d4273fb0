"""Recommend products that an agent has not sold yet.

Each product's *specialist* is the agent with the highest sale count for it, weighted by the
product's share of that agent's sales. An agent's *mentor* is the other agent whose specialist
products they sell most often. The mentor's products score from 1 to 2, based on their share of the
mentor's sales. All other products get a popularity score below 1, based on their number of sellers.

There are no pairwise comparisons of agents or products, so cost scales linearly with the history.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.defaults import REPORT_YEAR
from tallyboard.operators.joins import union_all
from tallyboard.operators.ordered import number_rows, top_per_group
from tallyboard.operators.spread import (
    SkewPartitioner,
    compute_key_sizes,
    select_key_sizes,
)
from tallyboard.schema import PRODUCTS, SALES, days_before_year
from tallyboard.sources.scratch import materialize
from tallyboard.sources.store import Location, Store

_RANKING_ORDER = ["-score", "product_id"]
_COMPANY = "company"
_PAGE_SIZE = 256
_AGENT_PRODUCT_KEY = ["agent_id", "product_id"]
# Agents with more distinct products than this are salted when filtering their candidates.
_PRODUCTS_PER_PART = 4096


def recommend_products(
    spark: SparkSession, location: Location, *, year: int = REPORT_YEAR, count: int = 10
) -> DataFrame:
    """Return the products each agent is most likely to sell for the first time in ``year``."""
    store = Store(spark, location)
    past_sales = store.read(SALES, days_before_year(year)).filter(F.col("quantity") > 0)
    spread = SkewPartitioner.over(past_sales)
    counts = (
        spread.by(past_sales, _AGENT_PRODUCT_KEY)
        .groupBy(*_AGENT_PRODUCT_KEY)
        .agg(F.count("*").alias("times"))
    )
    catalogue = store.read(PRODUCTS).select("product_id")
    key_sizes = compute_key_sizes(past_sales, ["product_id"])
    history = materialize(
        spread.lookup(counts, catalogue, ["product_id"], "left_semi", sizes=key_sizes)
    )

    # Allow for 3x the rows: each product an agent has sold adds a candidate from each of two rankings.
    spread = SkewPartitioner.over(history, times=3)
    aggregates = F.sum("times").alias("all_times"), F.count("*").alias("range_size")
    agents = materialize(history.groupBy("agent_id").agg(*aggregates))
    agent_key_sizes = select_key_sizes(agents, ["agent_id"], "range_size")
    shares = materialize(
        spread.lookup(history, agents, ["agent_id"], sizes=agent_key_sizes)
    )
    shares = shares.withColumn("share", F.expr("times / all_times"))
    products = materialize(_with_specialists(spread, shares))

    rankings = _build_rankings(shares, products)
    ranked = number_rows(
        rankings, ["ranking"], _RANKING_ORDER, "place", tasks=spread.tasks
    )
    agents_with_mentors = materialize(
        agents.join(_find_mentors(spread, history, products), "agent_id", "left")
    )
    candidates = _filter_unsold_candidates(
        spread, _read_rankings(spread, agents_with_mentors, ranked, count), shares
    )
    top_candidates = top_per_group(
        candidates, ["agent_id"], _RANKING_ORDER, count, "rank_no"
    )
    return top_candidates.select("agent_id", "rank_no", "product_id", "score")


def _with_specialists(spread: SkewPartitioner, shares: DataFrame) -> DataFrame:
    """Return each product's number of ``sellers`` and its specialist as ``mentor_id``."""
    specialist = F.expr("max_by(agent_id, (times * share, agent_id)) AS mentor_id")
    by_product = spread.by(shares, ["product_id"]).groupBy("product_id")
    return by_product.agg(F.count("*").alias("sellers"), specialist)


def _build_rankings(shares: DataFrame, products: DataFrame) -> DataFrame:
    """Score products in one ``ranking`` per agent, keyed by agent id, and one company-wide ranking."""
    agent_scores = shares.selectExpr(
        "string(agent_id) AS ranking", "product_id", "1 + share AS score"
    )
    popularity_scores = products.selectExpr(
        "product_id", "sellers / (sellers + 1) AS score"
    )
    return union_all(
        [agent_scores, popularity_scores.withColumn("ranking", F.lit(_COMPANY))]
    )


def _find_mentors(
    spread: SkewPartitioner, history: DataFrame, products: DataFrame
) -> DataFrame:
    key_sizes = select_key_sizes(products, ["product_id"], "sellers")
    with_specialists = spread.lookup(
        history, products.drop("sellers"), ["product_id"], sizes=key_sizes
    )
    return (
        spread.by(
            with_specialists.filter(F.col("mentor_id") != F.col("agent_id")),
            ["agent_id"],
        )
        .groupBy("agent_id", "mentor_id")
        .agg(F.sum("times").alias("times"))
        .groupBy("agent_id")
        .agg(F.expr("max_by(mentor_id, (times, mentor_id)) AS mentor_id"))
    )


def _read_rankings(
    spread: SkewPartitioner, readers: DataFrame, ranked: DataFrame, count: int
) -> DataFrame:
    """Return each agent's top candidates from their mentor's ranking and the company-wide ranking.

    In the worst case, the top ranks are all products the agent has already sold, so reading
    ``range_size + count`` rows is guaranteed to include the best unsold products. To limit skew,
    long reads are split into pages that go to separate tasks. Requests for a hot page, such as the
    first page of the company-wide ranking, are also distributed across tasks.
    """
    ranking_ids = F.array_compact(
        F.array(F.col("mentor_id").cast("string"), F.lit(_COMPANY))
    )
    requests = (
        readers.select(
            "agent_id", "range_size", F.explode(ranking_ids).alias("ranking")
        )
        .withColumn("depth", F.col("range_size") + count)
        .withColumn("page", F.expr(f"explode(sequence(0, depth DIV {_PAGE_SIZE}))"))
    )
    pages = ranked.withColumn("page", F.expr(f"place DIV {_PAGE_SIZE}"))
    key = ["ranking", "page"]
    row_count = F.expr(f"least(depth - page * {_PAGE_SIZE}, {_PAGE_SIZE})")
    within_depth = F.col("place") <= F.col("depth")
    return spread.lookup(
        requests,
        pages,
        key,
        where=within_depth,
        sizes=compute_key_sizes(requests, key, row_count),
    )


def _filter_unsold_candidates(
    spread: SkewPartitioner, candidates: DataFrame, shares: DataFrame
) -> DataFrame:
    """Drop candidates the agent has already sold and deduplicate the rest, keeping the highest score."""
    columns = [*_AGENT_PRODUCT_KEY, "range_size"]
    # A null score marks a product the agent has already sold.
    combined = union_all(
        [candidates.select(*columns, "score"), shares.select(*columns)]
    )
    salt = F.expr(
        f"pmod(xxhash64(product_id), range_size DIV {_PRODUCTS_PER_PART} + 1)"
    )
    return (
        spread.by(combined.withColumn("part", salt), ["agent_id", "part"])
        .groupBy(*_AGENT_PRODUCT_KEY, "part")
        .agg(
            F.max("score").alias("score"), F.bool_or(F.isnull("score")).alias("is_sold")
        )
        .filter("NOT is_sold")
    )
