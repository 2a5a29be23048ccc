"""Streaming deduplication of crash reports, with no limit on the time between duplicates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp

from crashline.functions.parsing import iso_date
from crashline.operators.keyed import first_per_key
from crashline.schemas import ROW_ID
from crashline.sources.feeds import entry_rejection_reason, with_named_fields


def deduplicate_crash_feed(feed: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return a stream of the first valid entry per row_id. Each micro-batch reads state only for its own keys.

    The output includes `fields`, the parsed `crash_date`, and its original text as `raw_date`. `dropDuplicates`
    is unsuitable because it keeps an arbitrary duplicate within a batch rather than the lowest `seq_no`.
    """
    columns = [ROW_ID, "crash_date", *fields]
    entries = with_named_fields(
        feed.filter(entry_rejection_reason().isNull()), columns
    ).select(*columns, "seq_no", "received_at")
    # In a streaming query this is the micro-batch timestamp, which stays the same when the batch is retried.
    batch_ts = current_timestamp()
    first_entries = first_per_key(
        entries.withColumn("batch", batch_ts), [ROW_ID], ["batch", "seq_no"]
    )
    new_entries = (
        first_entries.filter(col("batch") == batch_ts)
        .drop("batch")
        .withColumnRenamed("crash_date", "raw_date")
    )
    return new_entries.withColumn("crash_date", iso_date("raw_date"))
