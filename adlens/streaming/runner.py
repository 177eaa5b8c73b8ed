"""Running a streaming aggregate into a :class:`KeyedLog` table.

The aggregate runs in ``update`` mode: each micro-batch emits the keys whose
totals changed, with their full running totals from the state store.  Each
batch is appended to the table as version ``batch_id``; the table's current
rows are therefore the latest totals per key.  Progress (source offsets and
aggregation state) lives in the checkpoint folder, so a stopped query resumes
where it left off, and a batch replayed after a failure rewrites identical
rows under the same version, so nothing is lost or counted twice.

No watermark is set: a row exported weeks after its date still updates that
date.  The state holds one entry per key (day and channel, or campaign line),
which grows with the key space, not with the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from adlens.streaming.store import KeyedLog


def start_into_log(
    aggregate: DataFrame,
    log: KeyedLog,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start ``aggregate`` writing every micro-batch into ``log``.

    ``available_now`` processes what has arrived and stops; otherwise the
    query keeps running, triggered every ``processing_time``.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        log.append(batch, batch_id)

    writer = aggregate.writeStream.outputMode("update").foreachBatch(write_batch)
    writer = writer.option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
