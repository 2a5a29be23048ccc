"""Check that Arrow batches sent to Python workers stay bounded regardless of task input size. Uses synthetic exports."""

import pytest
from pyspark.sql import functions as F

from crashline.sources.crash_json import read_crash_files
from crashline.sources.pieces import BLOCK_BYTES
from tests.samples import make_crash, make_export, make_json_body, table, values


@pytest.fixture
def many_exports(spark):
    """Return a single-partition DataFrame containing 6 MB of exports."""
    bodies = (
        make_json_body(make_crash(f"r{i}", location="x" * 100_000)) for i in range(60)
    )
    return table(
        spark, "crash_files", *(make_export(*file) for file in enumerate(bodies))
    ).coalesce(1)


@pytest.fixture
def small_workers(spark, monkeypatch):
    """Fail any job that sends a Python worker an Arrow batch larger than 2 MiB."""
    dataframe_cls = type(spark.range(0))
    arrow_udf = F.arrow_udf
    map_in_arrow = dataframe_cls.mapInArrow

    def check_batch_size(batch):
        if batch.nbytes > 2 << 20:
            raise MemoryError(f"a batch of {batch.nbytes} bytes")
        return batch

    def patched_arrow_udf(func, return_type):
        return arrow_udf(lambda batch: func(check_batch_size(batch)), return_type)

    def patched_map_in_arrow(df, func, schema):
        return map_in_arrow(
            df, lambda batches: func(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(F, "arrow_udf", patched_arrow_udf)
    monkeypatch.setattr(dataframe_cls, "mapInArrow", patched_map_in_arrow)


@pytest.mark.parametrize("block_bytes", [1 << 20, 1 << 16], ids=["whole", "in blocks"])
def test_exports_are_ingested_in_small_batches(
    warehouse, many_exports, small_workers, set_option, block_bytes
):
    set_option(BLOCK_BYTES, block_bytes)
    set_option("spark.sql.shuffle.partitions", 1)
    assert warehouse.crashes.land_files(many_exports).rows == 60
    assert set(values(warehouse.crashes.rows(), "location")) == {"x" * 100_000}


def test_exports_are_read_in_small_batches(spark, many_exports, small_workers):
    _, entries_df = read_crash_files(many_exports)
    assert values(entries_df, "file_id", "position") == [
        (file_id, 0) for file_id in range(60)
    ]
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None
