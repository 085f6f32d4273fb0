"""Apply corrections to stored sales, regardless of arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.functions.columns import any_null
from tallyboard.operators.joins import union_all
from tallyboard.operators.key_filter import KeyFilter
from tallyboard.operators.ordered import get_last_per_key
from tallyboard.operators.screening import OUTCOME, RuleChain
from tallyboard.plans.ledger import ArchivableTable
from tallyboard.plans.loading.intake import ARCHIVED, USABLE, quarantine_rejected
from tallyboard.plans.loading.sales import find_existing_sales
from tallyboard.schema import AGENTS, CORRECTIONS, PRODUCTS, SALES
from tallyboard.sources.scratch import materialize
from tallyboard.sources.store import Location, Store

UPSERT = "upsert"
DELETE = "delete"


def validate_corrections(store: Store, restore: bool = True) -> DataFrame:
    """Deduplicate corrections and add their outcome. Deletes only require a non-archived key."""
    corrections = store.read(CORRECTIONS)
    change_kind = F.col("change_kind")
    return (
        RuleChain(corrections.distinct())
        .reject(
            "unknown_kind", change_kind.isNull() | ~change_kind.isin(UPSERT, DELETE)
        )
        .reject("missing", any_null(SALES.key))
        .reject_stored(
            ARCHIVED,
            ArchivableTable(store, SALES).archived_keys(corrections),
            SALES.key,
        )
        .settle(USABLE, change_kind == DELETE)
        .reject("missing", any_null(SALES.required))
        .reject_unknown(
            "unknown_agent", ArchivableTable(store, AGENTS).known(restore), AGENTS.key
        )
        .reject_unknown(
            "unknown_product",
            ArchivableTable(store, PRODUCTS).known(restore),
            PRODUCTS.key,
        )
        .accept(USABLE)
    )


def get_latest_changes(validated: DataFrame) -> DataFrame:
    """Return the latest valid correction for each sale."""
    valid_corrections = validated.filter(F.col(OUTCOME) == USABLE).drop(OUTCOME)
    return get_last_per_key(valid_corrections, SALES.key, ["changed_at", "change_id"])


def _upserts(changes: DataFrame) -> DataFrame:
    return changes.filter(F.col("change_kind") == UPSERT).select(*SALES.columns)


def apply_changes(sales: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the sales with their latest changes applied. Both inputs are read more than once."""
    return union_all([KeyFilter(changes, SALES.key).others(sales), _upserts(changes)])


def merge_corrections(store: Store, restore: bool = True) -> DataFrame:
    """Merge the corrections into the sales table and return the upserted rows."""
    with store.transaction() as txn:
        validated = materialize(validate_corrections(txn, restore))
        quarantine_rejected(txn, CORRECTIONS, validated, USABLE)
        changes = materialize(get_latest_changes(validated))
        ArchivableTable(txn, SALES).merge(_upserts(changes), superseded=changes)
    return _upserts(changes)


def apply_sale_corrections(
    spark: SparkSession, location: Location, *, restore: bool = True
) -> DataFrame:
    """Update, insert and delete sales, and return all live sales with an ``origin`` column.

    Only the daily partitions containing a changed sale are rewritten, and they are committed
    atomically. The operation is idempotent. Corrections to archived sales are quarantined. Archived
    agents and products are restored, or treated as unknown if ``restore`` is false.
    """
    store = Store(spark, location)
    sales_before_merge = store.open(SALES)
    upserts = merge_corrections(store, restore)
    key = list(SALES.key)
    updated = find_existing_sales(sales_before_merge, upserts).select(
        *key, F.lit("updated").alias("origin")
    )
    origins = (
        upserts.select(*key).join(updated, key, "left").fillna({"origin": "inserted"})
    )
    return store.read(SALES).join(origins, key, "left").fillna({"origin": "stored"})
