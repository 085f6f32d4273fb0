"""Run streaming queries that write micro-batches to the warehouse."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyboard.schema import Table, partition_by_day
from tallyboard.sources.scratch import materialize, scratch_block
from tallyboard.sources.store import Store


def define_delivery_log(name: str, source_table: Table, time: str) -> Table:
    """Define a table of the keys a stream has delivered, partitioned by day on ``time``."""
    columns = {
        column: source_table.columns[column] for column in (*source_table.key, time)
    }
    return Table(
        name, columns, source_table.key, partition_by_day(time), order=source_table.key
    )


@contextmanager
def first_deliveries(store: Store, log: Table, batch: DataFrame) -> Iterator[DataFrame]:
    """Yield the batch deduplicated against the delivery log, however late duplicates arrive.

    Duplicates are exact copies, so only the log partitions for the batch's dates are read. The new
    rows are logged when the block succeeds, after which replaying the batch yields no rows.
    """
    log_table = store.open(log)
    deduplicated_df = materialize(batch.distinct())
    delivered_df = log_table.read(log.partitions_of(deduplicated_df))
    new_df = deduplicated_df.join(
        delivered_df.select(*log.key), list(log.key), "left_anti"
    )
    yield new_df
    log_table.append(new_df)


def run_micro_batches(
    store: Store,
    table: Table,
    stream: DataFrame,
    process_batch: Callable[[Store, DataFrame, int], None],
    trigger_interval: str | None,
) -> DataFrame:
    """Call ``process_batch`` with each micro-batch and its ID, then read the target table."""

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_block(store.spark):
            process_batch(
                Store(store.spark, store.folders),
                _rebind_to_session(store.spark, batch),
                batch_id,
            )

    trigger = (
        {"availableNow": True}
        if trigger_interval is None
        else {"processingTime": trigger_interval}
    )
    query = (
        stream.writeStream.option(
            "checkpointLocation", store.path(f"_checkpoints/{table.name}")
        )
        .foreachBatch(run_batch)
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return store.open(table).read()


def _rebind_to_session(spark: SparkSession, batch: DataFrame) -> DataFrame:
    """Rebind a micro-batch DataFrame to the job's SparkSession.

    A streaming query runs in its own session, where adaptive query execution (AQE) may be
    disabled. Joins rely on AQE to handle skewed keys.
    """
    view_name = f"batch_{uuid4().hex}"
    batch.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
