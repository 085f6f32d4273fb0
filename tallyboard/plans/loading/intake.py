"""Shared ingestion helpers for id assignment, idempotent appends and quarantining lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyboard.operators.joins import lookup
from tallyboard.operators.ordered import with_running_aggregates, running_sum
from tallyboard.operators.screening import OUTCOME
from tallyboard.plans.ledger import ArchivableTable
from tallyboard.schema import ID, TEXT, Partition, Table
from tallyboard.sources.store import Store

ARCHIVED = "archived"
LOADED = "loaded"
USABLE = "usable"
WAS_LOADED = "was_loaded"


class RejectedLinesError(ValueError):
    """Raised when lines fail validation in a strict load. Nothing is written."""

    def __init__(self, feed: Table, counts: dict[str, int]):
        reasons = ", ".join(
            f"{count} {outcome}" for outcome, count in sorted(counts.items())
        )
        super().__init__(f"{feed.name} has rejected lines: {reasons}")
        self.counts = counts


def quarantine_of(feed: Table) -> Table:
    """Return the quarantine table for a feed's raw rejected lines and their outcomes."""
    return Table(f"rejected_{feed.name}", {**feed.columns, OUTCOME: TEXT}, feed.key)


def load_log_of(table: Table) -> Table:
    """Return the log table that tracks which feed lines have been appended to ``table``."""
    columns = dict(line_id=ID, content_hash=ID, load_no="int")
    return Table(
        f"loaded_{table.name}", columns, ("line_id",), Partition("load", "load_no")
    )


class IdempotentAppender:
    """Appends lines to a table and logs them so that reruns produce the same outcomes.

    Lines are logged under a sequential load number, which the append also records in the table
    version. Replacing the whole table therefore invalidates all previous loads.
    """

    def __init__(self, store: Store, table: Table):
        self.target = ArchivableTable(store, table)
        self._table = table
        self._log = store.open(load_log_of(table))
        self._number = store.open(table).version.batch_id + 1

    def marked(self, lines: DataFrame) -> DataFrame:
        """Add a ``WAS_LOADED`` flag for lines a previous load appended with the same values."""
        if not self._number:
            return lines.withColumn(WAS_LOADED, F.lit(False))
        hashed = lines.withColumn("content_hash", self._content_hash())
        committed_entries = self._log.read(F.col("load") < self._number)
        joined = lookup(hashed, committed_entries, ["line_id", "content_hash"], "left")
        return joined.select(*lines.columns, F.isnotnull("load_no").alias(WAS_LOADED))

    def append(self, accepted_lines: DataFrame) -> None:
        """Log and append the lines that are not flagged as ``WAS_LOADED``."""
        new_lines = accepted_lines.filter(~F.col(WAS_LOADED))
        log_columns = {
            "content_hash": self._content_hash(),
            "load_no": F.lit(self._number),
        }
        self._log.replace(
            new_lines.withColumns(log_columns), F.col("load") >= self._number
        )
        self.target.append(new_lines, self._number)

    def _content_hash(self) -> Column:
        columns = self._table.columns.items()
        return F.xxhash64(
            *(F.col(name).try_cast(data_type) for name, data_type in columns)
        )


def preserve_loaded_outcomes(lines: DataFrame) -> DataFrame:
    """Keep previously appended lines as ``LOADED`` so a rerun does not flag them as duplicates."""
    return lines.withColumn(
        OUTCOME, F.when(F.col(WAS_LOADED), LOADED).otherwise(F.col(OUTCOME))
    )


def quarantine_rejected(
    store: Store,
    feed: Table,
    lines: DataFrame,
    accepted_outcome: str,
    strict: bool = False,
) -> DataFrame:
    """Quarantine lines whose outcome is not ``accepted_outcome`` and return the accepted lines.

    A revalidated line replaces its previous quarantine entry, or is removed from quarantine if it
    passes. With ``strict``, any rejected line raises ``RejectedLinesError`` and nothing is written.
    """
    rejected = lines.filter(F.col(OUTCOME) != accepted_outcome)
    if strict and (counts := dict(rejected.groupBy(OUTCOME).count().collect())):
        raise RejectedLinesError(feed, counts)
    store.open(quarantine_of(feed)).merge(rejected, superseded=lines)
    return lines.filter(F.col(OUTCOME) == accepted_outcome)


def assign_ids(
    lines: DataFrame,
    accepted_outcome: str,
    id_column: str,
    first_id: int,
    feed: DataFrame,
) -> DataFrame:
    """Assign consecutive ids to accepted lines in ``line_id`` order, and null to the rest."""
    is_accepted = F.col(OUTCOME) == accepted_outcome
    aggregates = {id_column: running_sum(is_accepted.cast("int"))}
    numbered = with_running_aggregates(
        lines, [], ["line_id"], aggregates, spread_like=feed
    )
    return numbered.withColumn(
        id_column, F.when(is_accepted, F.col(id_column) + (first_id - 1))
    )
