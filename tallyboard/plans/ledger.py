"""Combined access to a live table and its archive.

Archived rows are excluded from reports but still subject to constraints. Loads therefore look up
keys and write through an ``ArchivableTable``, which maintains these invariants across archive runs:

* A key is either live or archived, never both, and archived sales and targets are immutable.
* Ids are never reused, and an archived agent's or product's name stays reserved.
* A live row's parents are live. An archived parent is restored with its original id when needed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyboard.functions.text import normalize_text
from tallyboard.operators.constraints import BrokenRulesError
from tallyboard.operators.key_filter import KeyFilter
from tallyboard.plans.identities import (
    advance_high_water_mark,
    record_archive_move,
    get_archived_names,
)
from tallyboard.schema import Table, archive_of
from tallyboard.sources.scratch import materialize
from tallyboard.sources.store import Store

IS_ARCHIVED = "is_archived"


class ArchivableTable:
    """One of the four stored tables and its archive. Every write method is atomic."""

    def __init__(self, store: Store, table: Table):
        self._store = store
        self._table = table
        self._archive = archive_of(table)
        self._key = list(table.key)

    @property
    def has_archive(self) -> bool:
        """Whether the archive table exists. If not, loads incur no archive overhead."""
        return self._store.has(self._archive)

    def rows(self, predicate: Column | None = None) -> DataFrame:
        """Return live and archived rows with an ``IS_ARCHIVED`` flag."""
        live_df = self._store.read_or_empty(self._table, predicate).withColumn(
            IS_ARCHIVED, F.lit(False)
        )
        if not self.has_archive:
            return live_df
        archived_df = self._store.read(self._archive, predicate)
        return live_df.union(archived_df.withColumn(IS_ARCHIVED, F.lit(True)))

    def known(self, include_archived: bool = True) -> DataFrame:
        """Return the rows a new row may reference, optionally with restorable archived rows."""
        return (
            self.rows()
            .filter(F.lit(include_archived) | ~F.col(IS_ARCHIVED))
            .drop(IS_ARCHIVED)
        )

    def holding(self, keys_df: DataFrame) -> DataFrame:
        """Return live and archived rows with a key in ``keys_df``, reading only its partitions."""
        candidates_df = self.rows(self._table.partitions_of(keys_df))
        return KeyFilter(keys_df, self._key).matching(candidates_df)

    def archived_keys(self, keys_df: DataFrame) -> DataFrame:
        """Return the keys in ``keys_df`` that exist in the archive."""
        if not self.has_archive:
            return self._table.empty(self._store.spark).select(self._key)
        return self.holding(keys_df).filter(IS_ARCHIVED).select(self._key)

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append rows. Their keys must not exist in the live table or the archive."""
        with self._store.transaction() as store:
            self._make_way(store, df)
            store.open(self._table).append(df, batch_id)

    def merge(self, df: DataFrame, superseded: DataFrame | None = None) -> None:
        """Upsert rows, deleting the live rows they supersede. Their keys must not be archived."""
        with self._store.transaction() as store:
            self._make_way(store, df)
            store.open(self._table).merge(df, superseded)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the live table, failing if a key or name conflicts with an archived row."""
        with self._store.transaction() as store:
            written_df = store.replace(self._table, df)
            self._refuse_archived_keys(written_df)
            self._refuse_retired_names(written_df)
            for parent in self._table.parents:
                ArchivableTable(store, parent).restore(written_df)
        return written_df

    def archive(self, df: DataFrame, predicate: Column) -> None:
        """Archive the live rows in ``df`` matching ``predicate``. Requires complete partitions.

        Rows are split by the predicate alone, which avoids a join on the key. Only partitions
        that lose rows are rewritten, and the archive is only appended to.
        """
        table = self._table
        df = materialize(
            df.select(*table.columns, predicate.eqNullSafe(True).alias("_leaves"))
        )
        to_archive_df = df.filter("_leaves")
        if self.has_archive and to_archive_df.isEmpty():
            return
        self._refuse_archived_keys(to_archive_df)
        partition_filter = table.partitions_of(to_archive_df)
        retained_df = table.with_partition(df).filter(
            partition_filter & ~F.col("_leaves")
        )
        with self._store.transaction() as store:
            store.open(self._archive).append(to_archive_df)
            store.open(table).replace(retained_df, partition_filter)
            if table.first_id is not None:
                advance_high_water_mark(store, table, to_archive_df)
                record_archive_move(store, table, to_archive_df, to_archive=True)

    def restore(self, keys_df: DataFrame) -> None:
        """Restore, unchanged, the archived agents or products whose ids appear in ``keys_df``."""
        if not self.has_archive:
            return
        to_restore_df = materialize(self.holding(keys_df).filter(IS_ARCHIVED))
        if to_restore_df.isEmpty():
            return
        with self._store.transaction() as store:
            store.open(self._table).append(to_restore_df)
            store.open(self._archive).merge(
                to_restore_df.limit(0), superseded=to_restore_df
            )
            record_archive_move(store, self._table, to_restore_df, to_archive=False)

    def _make_way(self, store: Store, df: DataFrame) -> None:
        for parent in self._table.parents:
            ArchivableTable(store, parent).restore(df)
        if self._table.first_id is not None:
            advance_high_water_mark(store, self._table, df)

    def _refuse_archived_keys(self, df: DataFrame) -> None:
        if self.has_archive and (count := self.archived_keys(df).count()):
            raise BrokenRulesError(
                f"{self._table.name}: {count} keys are in the archive already"
            )

    def _refuse_retired_names(self, df: DataFrame) -> None:
        for column in self._table.unique if self.has_archive else ():
            archived_df = get_archived_names(self._store, self._table)
            if (
                count := archived_df.select(normalize_text(column))
                .intersect(df.select(normalize_text(column)))
                .count()
            ):
                raise BrokenRulesError(
                    f"{self._table.name}: {count} values of {column} are retired"
                )
