"""Structured Streaming jobs of the bus.

Each job reads landed records as a stream, removes landed copies with a
keyed deduplication state (one entry per broker position, so a copy that
lands much later is still dropped), applies the same operators as the batch
jobs and writes through an exactly-once sink: the Parquet file sink (its
``_spark_metadata`` log makes retried batches invisible) or ``foreachBatch``
writes into a folder named by the batch id, overwritten on retry.  Every job
takes its checkpoint location as an argument, so a restart on the same
checkpoint resumes after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Block until an ``availableNow`` query has drained its input, re-raising its failure."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(str(exc))
    return query


def start(df: DataFrame, checkpoint: str, available_now: bool = True, interval: str | None = None, **opts):
    """A stream writer with its checkpoint and trigger: ``availableNow``, or every ``interval``."""
    writer = df.writeStream.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    for k, v in opts.items():
        writer = writer.option(k, v)
    return writer
