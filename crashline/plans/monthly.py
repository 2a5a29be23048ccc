"""An incidents table partitioned by month, which can be backfilled when the cutoff changes."""

import logging
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit, substring

from crashline.functions.parsing import iso_date, month_start
from crashline.operators.skew import with_partner
from crashline.plans.cleaning import (
    DEFAULT_CUTOFF,
    build_incidents,
    crash_passes_cutoff,
    has_person,
    person_passes_cutoff,
)
from crashline.schemas import CRASH_ID, INCIDENTS
from crashline.sinks.versioned import Draft, Version, VersionedFolder

log = logging.getLogger(__name__)


class MonthlyIncidents:
    def __init__(self, spark: SparkSession, location: str):
        self.folder = VersionedFolder(spark, location)

    def read(self, *months: str) -> DataFrame:
        """Read all incidents, or only the given month partitions, such as '2024-05' or 'undated'."""
        version = self.folder.latest()
        return version.read(INCIDENTS, *(months or version.datasets))

    def publish(
        self, crashes: DataFrame, people: DataFrame, cutoff: date = DEFAULT_CUTOFF
    ) -> int:
        """Overwrite all partitions and return the number of rows written."""
        with self.folder.draft() as draft:
            draft.clear(*draft.datasets)
            return _store(draft, crashes, people, cutoff)

    def backfill(
        self, crashes: DataFrame, people: DataFrame, cutoff: date
    ) -> DataFrame:
        """Apply a new cutoff, overwriting only the affected partitions, and return monthly counts before and after.

        `crashes` and `people` are the landed rows that the table was published from.
        """
        previous_version = self.folder.latest()
        if previous_version.number == 0:
            raise FileNotFoundError(
                f"no incidents have been published in {self.folder.root.location}"
            )
        months = _changed_months(
            crashes,
            people,
            datetime.fromisoformat(previous_version.notes["cutoff"]),
            cutoff,
        )
        log.info("moving the cutoff to %s changes %d months", cutoff, len(months))
        if months:
            with self.folder.draft() as draft:
                draft.clear(*months)
                _store(
                    draft,
                    crashes.filter(
                        _month_partition_value(iso_date("crash_date")).isin(months)
                    ),
                    people,
                    cutoff,
                )
        counts_before = _monthly_counts(previous_version, "before")
        counts_after = _monthly_counts(self.folder.latest(), "after")
        return counts_after.join(
            counts_before, expr("month_before <=> month_after"), "left"
        ).selectExpr(
            "month_after AS crash_month",
            "coalesce(rows_before, 0) AS rows_before",
            "rows_after",
            "coalesce(people_before, 0) AS people_before",
            "people_after",
        )


def _month_partition_value(timestamp: Column) -> Column:
    return coalesce(substring(timestamp.cast("string"), 1, 7), lit("undated"))


def _store(draft: Draft, crashes: DataFrame, people: DataFrame, cutoff: date) -> int:
    """Build and write incidents by month. Rebalancing avoids small files while splitting large months across tasks."""
    incidents = build_incidents(crashes, people, cutoff).withColumn(
        "crash_month", _month_partition_value(col("crash_date"))
    )
    draft.notes["cutoff"] = cutoff.isoformat()
    return draft.append_split(incidents.hint("rebalance", "crash_month"), "crash_month")


def _changed_months(
    crashes: DataFrame, people: DataFrame, old_cutoff: date, new_cutoff: date
) -> list[str]:
    """Return the months in which a crash, or one of its people, passes exactly one of the two cutoffs."""
    changed_crashes = crashes.filter(
        crash_passes_cutoff(old_cutoff) != crash_passes_cutoff(new_cutoff)
    )
    changed_people = people.filter(
        person_passes_cutoff(old_cutoff) != person_passes_cutoff(new_cutoff)
    )
    affected_crashes = changed_crashes.unionByName(
        with_partner(
            crashes.filter(crash_passes_cutoff(new_cutoff)), changed_people, CRASH_ID
        )
    )
    months = affected_crashes.select(
        _month_partition_value(iso_date("crash_date"))
    ).distinct()
    return [month for (month,) in months.collect()]


def _monthly_counts(version: Version, suffix: str) -> DataFrame:
    incidents = version.read(INCIDENTS, *version.datasets)
    return incidents.groupBy(month_start("crash_date").alias(f"month_{suffix}")).agg(
        count("*").alias(f"rows_{suffix}"),
        count_if(has_person()).alias(f"people_{suffix}"),
    )
