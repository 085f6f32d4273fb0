"""Generate synthetic starter sales to seed a new database."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyboard.defaults import PLAN_YEAR, SEED
from tallyboard.functions.draws import uniform
from tallyboard.functions.money import to_cents
from tallyboard.functions.times import date_literal, start_of_day
from tallyboard.operators.joins import lookup
from tallyboard.operators.ordered import number_rows
from tallyboard.plans.ledger import ArchivableTable
from tallyboard.schema import AGENTS, PRODUCTS, SALES
from tallyboard.sources.scratch import materialize
from tallyboard.sources.store import Location, Store

# Business hours in seconds, and scale factors for the random quantities and discounts.
OPENING_SECOND = 9 * 3600
OPEN_SECONDS = 8 * 3600
QUANTITY_SCALE = 500
MAX_DISCOUNT = 0.1


def generate_starter_sales(
    agents: DataFrame, products: DataFrame, year: int, seed: int
) -> DataFrame:
    """Generate one sale per character of each user name, skipping those with no matching product.

    The character code determines both the day of the year and the product, by its index in the
    product catalogue. Time, quantity and discount are pseudorandom.
    """

    def sample_uniform(name: str) -> Column:
        return uniform(seed, name, "agent_id", "char_pos")

    characters = (
        agents.select("agent_id", F.posexplode(F.split(F.rtrim("user_name"), "")))
        .filter(F.col("col") != "")
        .select(
            "agent_id",
            (F.col("pos") + 1).alias("char_pos"),
            F.ascii("col").alias("code"),
        )
    )
    indexed_products = number_rows(
        products.select("product_id", "list_price"), [], ["product_id"], "code", start=0
    )
    second_of_day = F.floor(OPENING_SECOND + OPEN_SECONDS * sample_uniform("second"))
    price_factor = 1 - MAX_DISCOUNT * F.sqrt(sample_uniform("discount"))
    sales = lookup(characters, indexed_products, ["code"]).withColumns(
        {
            "sale_date": F.date_add(date_literal(date(year, 1, 1)), "code"),
            "millis": second_of_day * 1000
            + F.floor(1000 * sample_uniform("millisecond")),
            "quantity": to_cents(
                1 + F.floor(F.sqrt(QUANTITY_SCALE * sample_uniform("quantity")))
            ),
            "unit_price": to_cents(F.col("list_price") * price_factor),
        }
    )
    sale_ts = (
        start_of_day("sale_date") + F.expr("INTERVAL 1 MILLISECOND") * _unique_millis()
    )
    return sales.select(
        "agent_id",
        "char_pos",
        "product_id",
        "list_price",
        "sale_date",
        sale_ts.alias("sale_ts"),
        "quantity",
        "unit_price",
    )


def _unique_millis() -> Column:
    """Return the sampled times, spacing collisions for a repeated character a millisecond apart.

    Colliding sales would have duplicate keys. Each window partition is one character of one name.
    """
    char_window = Window.partitionBy("agent_id", "code")
    ordered_window = char_window.orderBy("millis", "char_pos")
    row_num = F.row_number().over(ordered_window)
    next_free_millis = F.max(F.col("millis") - row_num).over(ordered_window) + row_num
    max_millis = (OPENING_SECOND + OPEN_SECONDS) * 1000 - 1
    return F.least(
        next_free_millis, max_millis - (F.count("*").over(char_window) - row_num)
    )


def synthesize_sales(
    spark: SparkSession, location: Location, *, year: int = PLAN_YEAR, seed: int = SEED
) -> DataFrame:
    """Overwrite all sales with starter sales for ``year``. Deterministic for a given seed."""
    store = Store(spark, location)
    sales = materialize(
        generate_starter_sales(store.read(AGENTS), store.read(PRODUCTS), year, seed)
    )
    ArchivableTable(store, SALES).replace(sales)
    return sales
