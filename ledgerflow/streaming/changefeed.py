"""Applying a stream of keyed change records with tombstones to a table, exactly once.

The stream is read from landed files with ``readStream``.  Each micro-batch
reduces its records to the winning change per key *including tombstones and
their order value* and appends that as a new part of the state table, so a
batch costs in proportion to its own size.  Readers resolve the winning
change per key across parts, so a late update older than a deletion stays
without effect; every ``compact_every`` parts the state is compacted into one.
Each append records its stream (named in the checkpoint folder) and batch: a
batch replayed after a failure finds itself recorded and writes nothing, and the checkpoint resumes the stream after
the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.operators.changes import latest_changes
from ledgerflow.sources.store import VersionedTable, stream_id


def stream_upsert(spark: SparkSession, source_path: str, schema: T.StructType, state: VersionedTable,
                  checkpoint: str, keys: list[str], order_col: str = "_updated", deleted_col: str = "deleted_at",
                  files_per_batch: int | None = None, fmt: str = "parquet", compact_every: int = 16) -> None:
    """Consume every change record available under ``source_path`` into ``state``, then stop.

    Records with a NULL key or NULL order value are ignored.  Run it again
    (after a stop, a crash or new files) with the same ``checkpoint`` to
    continue where the last committed batch ended.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    stream = reader.load(source_path).select(*schema.fieldNames())

    name = stream_id(spark, checkpoint)

    def apply(batch: DataFrame, batch_id: int) -> None:
        done = state.last_batch(name)
        if done is not None and batch_id <= done:
            return
        valid = batch.where(F.col(order_col).isNotNull())
        for k in keys:
            valid = valid.where(F.col(k).isNotNull())
        state.write(latest_changes(valid, keys, order_col, deleted_col), mode="append", batch=(name, batch_id))
        if len(state.commit_info()["parts"]) >= compact_every:
            state.write(current_state(state, keys, order_col, deleted_col))

    q = (stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def current_state(state: VersionedTable, keys: list[str], order_col: str = "_updated",
                  deleted_col: str = "deleted_at") -> DataFrame | None:
    """The winning change per key across the state's parts, tombstones included."""
    info = state.commit_info()
    if info is None:
        return None
    df = state.read()
    return df if len(info["parts"]) == 1 else latest_changes(df, keys, order_col, deleted_col)


def live_rows(state: VersionedTable, keys: list[str], order_col: str = "_updated",
              deleted_col: str = "deleted_at") -> DataFrame | None:
    """The table the change feed describes: winning changes that are not tombstones."""
    df = current_state(state, keys, order_col, deleted_col)
    if df is None:
        return None
    return df.where(F.col(deleted_col).isNull()).drop(deleted_col)
