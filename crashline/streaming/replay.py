"""Replay archived deliveries through a streaming job for backfills or testing."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from crashline.operators.ranges import build_range_predicates
from crashline.session import run_in_parallel
from crashline.sinks.scratch import create_scratch_dir
from crashline.streaming.runner import read_feed_stream


def replay(
    archives: Sequence[DataFrame],
    order_col: str,
    start_query: Callable[..., StreamingQuery],
    parts: int = 2,
) -> None:
    """Write each archive to its own input directory, in `parts` consecutive ranges of `order_col`.

    `start_query` receives one stream per archive and starts a query that processes the available data and stops.
    It is called after each range is written, so every run after the first resumes from the checkpoint.
    """
    spark = archives[0].sparkSession
    input_dirs = [create_scratch_dir(spark, "inbox") for _ in archives]
    streams = [
        read_feed_stream(spark, path, archive.schema)
        for archive, path in zip(archives, input_dirs, strict=True)
    ]
    for predicate in build_range_predicates(archives[0], order_col, parts):
        writers = [
            archive.filter(predicate).write.mode("append") for archive in archives
        ]
        run_in_parallel(
            spark,
            *(
                partial(writer.parquet, path)
                for writer, path in zip(writers, input_dirs, strict=True)
            )
        )
        start_query(*streams).awaitTermination()
