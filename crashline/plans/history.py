"""SCD Type 2 history of each crash record's cause, severity and weather, built from the amendment feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from crashline.operators.ordered import OrderedGroups
from crashline.schemas import ROW_ID
from crashline.sinks.scratch import materialize
from crashline.sinks.versioned import VersionedFolder
from crashline.sources.feeds import (
    amendment_rejection_reason,
    with_named_fields,
    revision,
)

TRACKED_COLUMNS = ("prim_contributory_cause", "most_severe_injury", "weather_condition")


def build_version_history(crashes: DataFrame, feed: DataFrame) -> DataFrame:
    """Return one row per change to the tracked columns, valid from its `updated_at` until the next change.

    Versions are ordered by `updated_at` and then by delivery order, with the stored row first, so late-arriving
    amendments are sequenced correctly. Reverting to earlier values also counts as a change.
    """
    valid_entries = with_named_fields(
        feed.filter(amendment_rejection_reason().isNull()),
        [ROW_ID, "updated_at", *TRACKED_COLUMNS],
    )
    columns = [ROW_ID, *TRACKED_COLUMNS, revision().alias("valid_from")]
    amendments = materialize(valid_entries.select(*columns, "seq_no"), "amendments")
    stored = crashes.select(*columns)
    amended_ids = amendments.select(ROW_ID).distinct()

    # Most records are never amended, so they can skip the sort.
    unamended = stored.join(amended_ids, ROW_ID, "left_anti").withColumn(
        "version_no", lit(1)
    )
    versions = stored.join(amended_ids, ROW_ID, "left_semi").unionByName(
        amendments, allowMissingColumns=True
    )
    history = _number_changes(versions).unionByName(unamended, allowMissingColumns=True)
    return history.selectExpr(
        ROW_ID,
        "version_no",
        *TRACKED_COLUMNS,
        "valid_from",
        "later.valid_from AS valid_to",
        "later IS NULL AS is_current"
    )


def write_version_history(
    spark: SparkSession, crashes: DataFrame, feed: DataFrame, location: str
) -> DataFrame:
    """Overwrite the history table at `location` and read it back."""
    history = build_version_history(crashes, feed)
    with VersionedFolder(spark, location).draft() as draft:
        draft.replace("history", history)
    return draft.read(history.schema, "history")


def _number_changes(versions: DataFrame) -> DataFrame:
    order_by = ["valid_from", "seq_no"]
    with_previous = (
        OrderedGroups(versions, order_by, [ROW_ID])
        .previous("earlier", TRACKED_COLUMNS)
        .rows()
    )
    changes = with_previous.filter(
        ~struct(*TRACKED_COLUMNS).eqNullSafe(col("earlier"))
    ).drop("earlier")
    return (
        OrderedGroups(changes, order_by, [ROW_ID])
        .rank("version_no")
        .following("later", ["valid_from"])
        .rows()
    )
