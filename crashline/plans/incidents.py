"""The published incidents table, which every report reads."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, lit, some, struct, when

from crashline.operators.sieve import prefiltered_semi_join, split_by_possible_match
from crashline.operators.skew import (
    join_lookup,
    left_join_children,
    with_partner,
    without_partner,
)
from crashline.plans.cleaning import (
    DEFAULT_CUTOFF,
    clean_crashes,
    clean_people,
    cleaned_column,
    crash_passes_cutoff,
    has_person,
    build_incidents_for_write,
)
from crashline.plans.landing import CrashLanding, PeopleLanding
from crashline.plans.layout import BucketedRows, compacted_in
from crashline.plans.scripts import StoredResults, split_statements
from crashline.schemas import CRASH_ID, INCIDENTS
from crashline.session import held_setting, run_in_parallel, is_small
from crashline.sinks.catalog import validate_identifier, publish_table
from crashline.sinks.files import write_parquet
from crashline.sinks.scratch import materialize, materialize_if_needed
from crashline.sinks.versioned import Draft, Version, VersionedFolder

log = logging.getLogger(__name__)

TABLE_NAME = "traffic_incidents_table"
DEFAULT_TABLE = f"traffic.{TABLE_NAME}"

INJURY_SUMMARY_SQL = f"""
SELECT injury_classification,
       count(*) AS cases,
       count(DISTINCT crash_record_id) AS crashes,
       avg(nullif(age, -1)) AS mean_age
FROM {TABLE_NAME}
GROUP BY injury_classification
"""


@dataclass(frozen=True)
class Published:
    """The result of a load. A load succeeds only if the resulting table is non-empty."""

    table: str
    rows_written: int
    succeeded: bool
    values_rounded: int = 0

    def logged(self) -> "Published":
        log.log(
            (
                logging.INFO
                if self.succeeded and not self.values_rounded
                else logging.WARNING
            ),
            "%s",
            self,
        )
        return self


class IncidentsTable:
    """Incidents stored under `location` and published in the catalog as `name`.

    `refresh` partitions by month, separating matched rows (with a person) from unmatched rows (no person yet).
    Matched rows are append-only for new deliveries, so a refresh rewrites only the unmatched partitions of months
    with new people, and the months of amended crashes.
    """

    def __init__(self, spark: SparkSession, location: str, name: str = DEFAULT_TABLE):
        self.spark = spark
        self.name = validate_identifier(name)
        self.folder = VersionedFolder(spark, location)

    def read(self) -> DataFrame:
        """Read the table by name, re-registering it if the catalog does not persist across sessions."""
        if not self.spark.catalog.tableExists(self.name):
            if self.folder.latest().number == 0:
                raise FileNotFoundError(
                    f"no incidents have been published in {self.folder.root.location}"
                )
            publish_table(self.folder.latest(), self.name, INCIDENTS)
        return self.spark.table(self.name)

    def query(self, statement: str = INJURY_SUMMARY_SQL) -> DataFrame:
        """Run one SQL query. Refer to the table by its unqualified name; double quotes delimit identifiers."""
        results = self._results(statement)
        if len(results) != 1:
            raise ValueError(f"expected one query, not {len(results)}")
        return results[0]

    def run_script(self, script: str, output: str) -> StoredResults:
        """Run semicolon-separated queries, using the same syntax as `query`, and store each result under `output`."""
        stored = StoredResults(self.spark, output)
        log.info(
            "rows by statement in %s: %s", output, stored.write(self._results(script))
        )
        return stored

    def rebuild(
        self, crashes: DataFrame, people: DataFrame, cutoff: date = DEFAULT_CUTOFF
    ) -> Published:
        """Overwrite the table with incidents built from the given landing rows."""
        return self.replace(build_incidents_for_write(crashes, people, cutoff))

    def replace(self, incidents: DataFrame) -> Published:
        with self.folder.draft() as draft:
            draft.clear(*draft.datasets)
            draft.notes = {"basis": None}
            rows_written = draft.append("incidents", incidents)
        return self._publish(rows_written)

    def refresh(
        self,
        crashes: CrashLanding,
        people: PeopleLanding,
        cutoff: date = DEFAULT_CUTOFF,
        full: bool = False,
    ) -> Published:
        """Incrementally apply rows landed or amended since the last refresh, and record the applied versions.

        Runs a full rebuild if `full` is set, on the first run, when the cutoff has changed, or when new exports
        have superseded people records.
        """
        crash_version = crashes.folder.latest()
        people_version = people.folder.latest()
        build_config = [
            cutoff.isoformat(),
            crash_version.root.location,
            people_version.root.location,
            "by month",
        ]
        latest_versions = {
            "crashes": crash_version.number,
            "people": people_version.number,
        }
        rows_written = 0
        with self.folder.draft() as draft:
            applied_versions = (
                draft.notes["applied"]
                if draft.notes.get("basis") == build_config
                else None
            )
            if (
                full
                or applied_versions is None
                or people_version.folders(
                    "superseded", after=applied_versions["people"]
                )
            ):
                draft.clear(*draft.datasets)
                rows_written = _store(
                    draft,
                    build_incidents_from_landing(
                        crashes, people, cutoff, (crash_version, people_version)
                    ),
                )
            elif applied_versions != latest_versions:
                new_crashes = clean_crashes(
                    crashes.rows(crash_version, after=applied_versions["crashes"]),
                    cutoff,
                )
                new_people = clean_people(
                    people.rows(people_version, after=applied_versions["people"]),
                    cutoff,
                )
                rows_written = _apply_changes(
                    draft,
                    old_crashes=crashes.rows(crash_version).filter(
                        col("landed_in") <= applied_versions["crashes"]
                    ),
                    new_crashes=_materialize_new_rows(
                        new_crashes, crash_version, after=applied_versions["crashes"]
                    ),
                    amended=crashes.amended(
                        crash_version, after=applied_versions["crashes"]
                    ).filter(crash_passes_cutoff(cutoff)),
                    old_people=people.rows(people_version).filter(
                        col("landed_in") <= applied_versions["people"]
                    ),
                    new_people=_materialize_new_rows(
                        new_people, people_version, after=applied_versions["people"]
                    ),
                    cutoff=cutoff,
                )
            draft.notes = {"basis": build_config, "applied": latest_versions}
        return self._publish(rows_written)

    def _results(self, script: str) -> list[DataFrame]:
        self.read()
        cte = f"WITH {self.name.rpartition('.')[2]} AS (SELECT * FROM {self.name})"
        return [
            self.spark.sql(f"{cte}\n({statement})")
            for statement in split_statements(script)
        ]

    def _publish(self, rows_written: int) -> Published:
        version = self.folder.latest()
        publish_table(version, self.name, INCIDENTS)
        return Published(
            self.name, rows_written, succeeded=bool(version.datasets)
        ).logged()


def build_incidents_from_landing(
    crashes: CrashLanding,
    people: PeopleLanding,
    cutoff: date = DEFAULT_CUTOFF,
    versions: tuple[Version, Version] | None = None,
) -> DataFrame:
    """Build incidents from the two landing tables, using a bucketed join where both are bucketed."""
    crash_version, people_version = versions or (
        crashes.folder.latest(),
        people.folder.latest(),
    )
    if "buckets" in crash_version.notes and "buckets" in people_version.notes:
        bucketed_incidents, remaining_incidents = join_bucketed(
            crashes.by_crash_id(crash_version),
            people.by_crash_id(people_version),
            cutoff,
        )
        return bucketed_incidents.union(remaining_incidents)
    return build_incidents_for_write(
        crashes.rows(crash_version), people.rows(people_version), cutoff
    )


def join_bucketed(
    crashes: BucketedRows, people: BucketedRows, cutoff: date = DEFAULT_CUTOFF
) -> tuple[DataFrame, DataFrame]:
    """Return the incidents from the shuffle-free bucketed join, and the remaining incidents.

    The remainder covers unbucketed people and every id with an unbucketed crash. Bucketed people are read a
    second time only for those ids.
    """
    unbucketed_crashes = clean_crashes(crashes.loose, cutoff)
    bucketed_crashes = clean_crashes(crashes.settled, cutoff)
    unbucketed_people = clean_people(people.loose, cutoff)
    bucketed_people = clean_people(people.settled, cutoff)
    ids = unbucketed_crashes.selectExpr(CRASH_ID, "true AS is_crash").union(
        unbucketed_people.selectExpr(CRASH_ID, "false")
    )
    unbucketed_ids = materialize(
        ids.groupBy(CRASH_ID).agg(some("is_crash").alias("has_loose_crash")),
        "loose-ids",
    )

    def add_bucketed_rows(
        unbucketed: DataFrame, bucketed: DataFrame, crash_ids: DataFrame
    ) -> DataFrame:
        return materialize_if_needed(
            unbucketed.unionByName(bucketed.join(crash_ids, CRASH_ID, "left_semi")),
            "loose-rows",
        )

    parents = add_bucketed_rows(unbucketed_crashes, bucketed_crashes, unbucketed_ids)
    children = add_bucketed_rows(
        unbucketed_people, bucketed_people, unbucketed_ids.filter("has_loose_crash")
    )
    fully_bucketed_crashes = bucketed_crashes.join(
        unbucketed_ids, CRASH_ID, "left"
    ).filter("has_loose_crash IS NOT TRUE")
    joined = fully_bucketed_crashes.join(
        bucketed_people.hint("merge"), CRASH_ID, "left"
    )
    # A crash whose people are all unbucketed has no match in its bucket, but must not appear as having no people.
    bucketed_incidents = joined.filter(
        has_person() | col("has_loose_crash").isNull()
    ).drop("has_loose_crash")
    return bucketed_incidents, left_join_children(
        parents, children, CRASH_ID, merge=True
    )


def _month_partition() -> Column:
    return expr("coalesce(left(string(crash_date), 7), 'undated')")


def _store(draft: Draft, incidents: DataFrame, gathered: bool = False) -> int:
    """Append incidents by month. Set `gathered` for rows read from those partitions, already clustered and sorted."""
    with_partition = incidents.withColumn(
        "part",
        concat(
            when(has_person(), "matched_").otherwise("waiting_"), _month_partition()
        ),
    )
    write = partial(write_parquet, partition_by="part", compression="zstd")
    if gathered:
        with held_setting(
            draft.spark, "spark.sql.maxConcurrentOutputFileWriters", "64"
        ):
            return draft.append_split(with_partition, "part", write)
    return draft.append_split(
        with_partition.hint("rebalance", "part").sortWithinPartitions("part", CRASH_ID),
        "part",
        write,
    )


def _materialize_new_rows(
    new_rows: DataFrame, version: Version, after: int
) -> DataFrame:
    """Materialize rows landed since version `after` if they were compacted, as each reuse would need a full scan."""
    return (
        materialize(new_rows, "new-rows") if compacted_in(version) > after else new_rows
    )


def _apply_changes(
    draft: Draft,
    *,
    old_crashes: DataFrame,
    new_crashes: DataFrame,
    amended: DataFrame,
    old_people: DataFrame,
    new_people: DataFrame,
    cutoff: date,
) -> int:
    """Add incidents for new crashes and people, and recompute each amended crash id within its original month.

    Each landing table is scanned once for the affected ids. Other pairs of existing rows are not recomputed,
    which matters because nearly every delivery affects the id with the most people. New rows must already be
    cleaned; old rows are passed as raw landing rows.
    """
    # Wrapping the id in a struct makes the join null-safe, so amended crashes with a null id are recomputed too.
    null_safe_id = struct(CRASH_ID).alias("id")
    id_and_month = struct(CRASH_ID, _month_partition().alias("month")).alias("redone")
    amended = amended.select(CRASH_ID, cleaned_column("crash_date"))

    def filter_affected(df: DataFrame, new_rows: DataFrame) -> DataFrame:
        # With the ids materialized, AQE handles skew itself, so no scan is needed to detect hot keys.
        ids = materialize(
            new_rows.select(null_safe_id)
            .union(amended.select(null_safe_id))
            .distinct(),
            "touched-ids",
        )
        return materialize(
            prefiltered_semi_join(df.select("*", null_safe_id), ids).drop("id"),
            "touched",
        )

    def filter_by_amendment(
        join_fn: Callable[..., DataFrame], df: DataFrame
    ) -> DataFrame:
        return join_fn(
            df.select("*", id_and_month), amended.select(id_and_month), "redone"
        ).drop("redone")

    old_crashes, old_people = run_in_parallel(
        draft.spark,
        lambda: filter_affected(
            clean_crashes(old_crashes, cutoff), new_rows=new_people
        ),
        lambda: filter_affected(clean_people(old_people, cutoff), new_rows=new_crashes),
    )
    unamended_crashes = filter_by_amendment(without_partner, old_crashes)
    crashes_to_recompute = filter_by_amendment(with_partner, old_crashes)
    rebuilt_incidents = left_join_children(
        new_crashes.union(crashes_to_recompute), old_people.union(new_people), CRASH_ID
    )
    new_people_incidents = join_lookup(new_people, unamended_crashes, [CRASH_ID])

    month_flags = amended.select(_month_partition(), lit(True)).union(
        old_crashes.select(_month_partition(), lit(False))
    )
    affected_months = month_flags.distinct().collect()
    unmatched_partitions = {f"waiting_{month}" for month, _ in affected_months}
    matched_partitions = {
        f"matched_{month}" for month, is_amended in affected_months if is_amended
    }
    still_unmatched = without_partner(
        draft.read(INCIDENTS, *unmatched_partitions), new_people, CRASH_ID
    )
    possibly_amended = draft.read(INCIDENTS, *matched_partitions)
    rows_copied = 0
    draft.clear(*unmatched_partitions, *matched_partitions)
    if not is_small(possibly_amended):
        possibly_amended, unaffected = split_by_possible_match(
            possibly_amended, amended.select(CRASH_ID)
        )
        rows_copied = _store(draft, unaffected, gathered=True)
        possibly_amended = materialize(possibly_amended, "in-doubt")
    unchanged = filter_by_amendment(
        without_partner, possibly_amended.union(still_unmatched)
    )
    return rows_copied + _store(
        draft,
        rebuilt_incidents.unionByName(new_people_incidents).unionByName(unchanged),
    )
