"""Incremental view maintenance with ``foreachBatch``.

Additive views (sums and counts per key) run as streaming aggregates in
update mode whose only store is Spark's state store. The view is read from
the last committed state (:func:`run_totals`, :func:`totals_of`), so a
micro-batch writes no more than the keys it changed.

Order-dependent views are ``compute(events) -> rows`` keyed by some columns
(:class:`View`, :func:`run_view`). Each micro-batch:

1. stores the batch's new events (the stream drops ids seen before in its
   state store; a replayed batch overwrites its own folder);
2. takes the view keys the batch touches (from the whole batch, so a replay
   after a failure recomputes the same keys);
3. recomputes the view for those keys from all their stored events;
4. writes a new version of the view named by the batch id: the previous
   version without those keys, plus the recomputed rows.

Because step 3 always reads every stored event of a key, the result after
the stream is drained equals the batch job over all events, whatever the
batch sizes, arrival order or lateness. Writes are idempotent per batch id,
and Spark's checkpoint records which batches are done.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from emporium.sources.loaders import _matches, _versions


@dataclass
class View:
    """Where a live view keeps its events, results and checkpoint.

    ``keyed`` adds the view's key columns to events (it may emit several
    rows per event when an event feeds several keys).
    """

    root: str
    event_id: str
    keys: Sequence[str]
    keyed: Callable[[DataFrame], DataFrame]
    compute: Callable[[DataFrame], DataFrame]

    @property
    def events(self) -> str:
        return f"{self.root}/events"

    @property
    def result(self) -> str:
        return f"{self.root}/result"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"


def latest_version(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """Newest complete version, or the newest older than ``before``."""
    versions = [v for v in _versions(spark, path) if before is None or v < before]
    if not versions:
        return None
    return spark.read.parquet(f"{path}/version={versions[-1]}")


EVENT_BUCKETS = 64


def _bucket(keys: Sequence[str]):
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(EVENT_BUCKETS)).cast("int")


def write_batch_events(batch: DataFrame, table: str, batch_id: int, keys: Sequence[str] = ()) -> None:
    """Store a micro-batch's events under ``batch_id=<id>``, replacing a failed attempt.

    With ``keys``, events are also split by a hash bucket of the keys, so a
    later batch reads only the buckets of the keys it touches.
    """
    writer = batch.withColumn("key_bucket", _bucket(keys)).write.partitionBy("key_bucket") if keys else batch.write
    writer.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")


def apply_batch(view: View, batch: DataFrame, batch_id: int) -> None:
    """Fold one micro-batch of new events into the view (steps 1-4 above).

    The stream de-duplicates events by id in Spark's state store, so a batch
    holds only events not seen before and step 1 is a plain write. When the
    view's keys are columns of the events, events are stored by key bucket
    and the touched keys are joined on their bucket too, which lets Spark
    prune the stored events to those buckets.
    """
    spark = batch.sparkSession
    batch = batch.persist()
    bucketed = all(k in batch.columns for k in view.keys)
    try:
        write_batch_events(batch, view.events, batch_id, view.keys if bucketed else ())
        keys = view.keyed(batch).select(*view.keys).distinct()
        stored = spark.read.parquet(view.events).drop("batch_id")
        if bucketed:
            keys = keys.withColumn("key_bucket", _bucket(view.keys))
            events = view.keyed(stored).join(keys, [*view.keys, "key_bucket"], "left_semi").drop("key_bucket")
            keys = keys.drop("key_bucket")
        else:
            events = view.keyed(stored).join(keys, list(view.keys), "left_semi")
        rows = view.compute(events)
        previous = latest_version(spark, view.result, before=batch_id)
        if previous is not None:
            rows = previous.join(keys, list(view.keys), "left_anti").unionByName(rows.select(*previous.columns))
        rows.write.mode("overwrite").parquet(f"{view.result}/version={batch_id}")
    finally:
        batch.unpersist()


def start(stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None], available_now: bool = True):
    """Start a ``foreachBatch`` query; with ``available_now`` it stops once drained."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_view(stream: DataFrame, view: View, available_now: bool = True):
    deduped = stream.dropDuplicates([view.event_id])
    return start(deduped, view.checkpoint, lambda df, bid: apply_batch(view, df, bid), available_now)


def drain(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def result_of(spark: SparkSession, view: View, empty: DataFrame) -> DataFrame:
    """The view's newest result, or ``empty`` before the first batch."""
    found = latest_version(spark, view.result)
    return empty if found is None else found


def upsert_version(changed: DataFrame, result: str, keys: Sequence[str], batch_id: int) -> None:
    """Write result version ``batch_id``: the previous version with ``changed`` upserted by ``keys``.

    ``changed`` carries absolute values (not deltas) and the base is the
    newest version older than the batch, so replaying a batch rewrites the
    same version.
    """
    spark = changed.sparkSession
    previous = latest_version(spark, result, before=batch_id)
    rows = changed
    if previous is not None:
        rows = previous.join(changed.select(*keys), list(keys), "left_anti").unionByName(changed.select(*previous.columns))
    rows.write.mode("overwrite").parquet(f"{result}/version={batch_id}")


def run_totals(aggregated: DataFrame, root: str, available_now: bool = True):
    """Run a streaming aggregate whose running values stay in the state store under ``root``.

    De-duplication keeps its ids there too. There is no watermark, so no late
    row is dropped. Read the values with :func:`totals_of`.
    """
    writer = aggregated.writeStream.outputMode("update").option("checkpointLocation", f"{root}/checkpoint").format("noop")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def totals_of(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The aggregate of :func:`run_totals` as of its last finished micro-batch, also while it runs.

    ``schema`` names and types the grouping columns and then the aggregates, in
    the order in which the stream states them. Aggregates must be sums, counts,
    minima or maxima, which are stored as they are. No row before the first batch.
    """
    checkpoint = f"{root}/checkpoint"
    wanted = spark.createDataFrame([], schema)
    if not _matches(spark, f"{checkpoint}/commits/[0-9]*"):
        return wanted
    operators = spark.read.format("state-metadata").load(checkpoint).where("operatorName = 'stateStoreSave'")
    state = spark.read.format("statestore").option("operatorId", operators.first().operatorId).load(checkpoint)
    stored = []
    for part in ("key", "value"):
        fields = state.schema[part].dataType.fields
        # Sums share one name, so fields are told by position. A decimal sum has a flag beside it for "nothing summed".
        numbered = F.col(part).cast(StructType([StructField(f"_{i}", f.dataType) for i, f in enumerate(fields)]))
        stored += [numbered[f"_{i}"] for i, f in enumerate(fields) if f.name != "isEmpty"]
    if len(stored) != len(wanted.columns):
        raise ValueError(f"{root} keeps {len(stored)} columns, not {wanted.columns}")
    return state.select(*[c.cast(f.dataType).alias(f.name) for c, f in zip(stored, wanted.schema)])
