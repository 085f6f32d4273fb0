"""Track agent and product ids and names to prevent their reuse.

``id_marks`` stores each table's high-water mark, the largest id it has ever held. ``retired_names``
lists every agent and product ever archived, with its reserved user name or SKU. Both are retained
after the rows themselves are removed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.schema import ID_HIGH_WATER_MARKS, RETIRED_NAMES, Table, archive_of
from tallyboard.sources.store import Store


def next_id(store: Store, table: Table) -> int:
    """Return the next id above the high-water mark and all stored ids, or ``first_id`` if none."""
    ids_df = store.read_or_empty(
        ID_HIGH_WATER_MARKS, F.col("table_name") == table.name
    ).select("last_id")
    for source_table in filter(store.has, (table, archive_of(table))):
        ids_df = ids_df.union(store.read(source_table).select(*table.key))
    (max_id,) = ids_df.agg(F.max("last_id")).first()
    return table.first_id if max_id is None else max_id + 1


def advance_high_water_mark(store: Store, table: Table, df: DataFrame) -> None:
    """Advance the table's high-water mark to cover the ids in ``df``. It never decreases."""
    high_water_marks = store.open(ID_HIGH_WATER_MARKS)
    ids_df = high_water_marks.read().union(df.select(F.lit(table.name), *table.key))
    high_water_marks.replace(
        ids_df.groupBy("table_name").agg(F.max("last_id").alias("last_id"))
    )


def reset_high_water_mark(store: Store, table: Table) -> None:
    """Clear the high-water mark after a full reload, so ids continue from the table's own rows."""
    if store.has(ID_HIGH_WATER_MARKS):
        store.replace(
            ID_HIGH_WATER_MARKS,
            store.read(ID_HIGH_WATER_MARKS, F.col("table_name") != table.name),
        )


def get_archived_names(store: Store, table: Table) -> DataFrame:
    """Return the id and unique name of each currently archived row of the table."""
    archived_filter = (F.col("table_name") == table.name) & F.col("is_retired")
    entries_df = store.read_or_empty(RETIRED_NAMES, archived_filter)
    return entries_df.select("owner_id", "unique_name").toDF(*table.key, *table.unique)


def get_used_names(store: Store, table: Table) -> DataFrame:
    """Return the id and unique name of each live or archived row of the table."""
    live_df = store.read_or_empty(table).select(*table.key, *table.unique)
    archived_df = store.read_or_empty(archive_of(table)).select(live_df.columns)
    return live_df.union(archived_df.union(get_archived_names(store, table)).distinct())


def record_archive_move(
    store: Store, table: Table, df: DataFrame, to_archive: bool
) -> None:
    """Record rows as archived or restored. Once set, the ``restored`` flag is never cleared."""
    registry = store.open(RETIRED_NAMES)
    key_columns = list(RETIRED_NAMES.key)
    moved_df = df.select(*table.key, F.lit(table.name), *table.unique).toDF(
        *key_columns, "unique_name"
    )
    # A row already in the registry is either being restored or being re-archived after a restore.
    existing_df = registry.read().select(*key_columns, F.lit(True).alias("restored"))
    entries_df = moved_df.join(existing_df, key_columns, "left").fillna(
        {"restored": False}
    )
    registry.merge(
        entries_df.withColumn("is_retired", F.lit(to_archive)), superseded=moved_df
    )
