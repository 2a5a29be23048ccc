"""Write the standard reports in a single atomic commit."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from crashline.functions.injuries import INJURY_COLUMN
from crashline.operators.summaries import count_by_each
from crashline.reports import standard
from crashline.session import run_in_parallel
from crashline.sinks.versioned import Draft, VersionedFolder


@dataclass(frozen=True)
class Report:
    """Definition of how a report is computed and stored.

    If `counted_by` is set, the input is counts grouped by those columns instead of the incidents. If `by_sex` is set,
    the report is stored as one output per sex.
    """

    compute: Callable[[DataFrame], DataFrame]
    schema: str
    counted_by: tuple[str, ...] = ()
    by_sex: bool = False


_CAUSE_COLUMNS = (standard.CAUSE, standard.ACTION, standard.CONDITION)

REPORTS = {
    "time_of_day": Report(
        standard.time_of_day,
        "crash_hour int, num_crashes bigint, sort_pos int",
        ("crash_hour",),
    ),
    "age_sex_injury": Report(
        standard.age_sex_injury,
        "age double, age_label string, sex string, injury_classification string, cases bigint, sort_pos int",
        ("age", "sex", INJURY_COLUMN),
        by_sex=True,
    ),
    "safety_measures": Report(
        standard.safety_measures,
        "safety_equipment string, airbag_deployed string, injury_classification string, cases bigint, sort_pos int",
        ("safety_equipment", "airbag_deployed", INJURY_COLUMN),
    ),
    "environment": Report(
        standard.environment,
        "weather_condition string, lighting_condition string, num_crashes bigint, sort_pos int",
        ("weather_condition", "lighting_condition"),
    ),
    "crash_causes": Report(
        standard.crash_causes,
        "prim_contributory_cause string, driver_action string, physical_condition string, num_cases bigint, "
        "sort_pos int",
        _CAUSE_COLUMNS,
    ),
    "cause_frequency": Report(
        standard.cause_frequency,
        "prim_contributory_cause string, num_combinations bigint, num_cases bigint, sort_pos int",
        _CAUSE_COLUMNS,
    ),
    "action_condition_matrix": Report(
        standard.action_condition_matrix,
        "driver_action string, physical_condition string, num_cases bigint, row_pos int, column_pos int",
        _CAUSE_COLUMNS,
    ),
    "cell_phone": Report(
        standard.cell_phone,
        "cell_phone_use string, num_cases bigint, sort_pos int, has_person boolean",
        ("cell_phone_use",),
    ),
    "geo_points": Report(
        standard.geo_points, "latitude double, longitude double, location string"
    ),
}

# Report name -> (numeric key, string keys, count column).
COUNTING_REPORTS = {
    "time_of_day": ("crash_hour", [], "num_crashes"),
    "age_sex_injury": ("age", ["sex", "injury_classification"], "cases"),
    "safety_measures": (
        "NULL",
        ["safety_equipment", "airbag_deployed", "injury_classification"],
        "cases",
    ),
    "environment": ("NULL", ["weather_condition", "lighting_condition"], "num_crashes"),
    "crash_causes": ("NULL", _CAUSE_COLUMNS, "num_cases"),
    "cell_phone": ("NULL", ["cell_phone_use"], "num_cases"),
}


class ReportFolder:
    def __init__(self, spark: SparkSession, location: str):
        self.folder = VersionedFolder(spark, location)

    def write(
        self, incidents: DataFrame, names: Iterable[str] = REPORTS
    ) -> dict[str, int]:
        """Overwrite the named reports (all by default) and return their row counts. Aggregations share one scan."""
        sources = dict.fromkeys(names, incidents)
        if count_reports := [name for name in sources if REPORTS[name].counted_by]:
            counts = count_by_each(
                incidents,
                [REPORTS[name].counted_by for name in count_reports],
                "num_cases",
            )
            sources.update(zip(count_reports, counts, strict=True))
        with self.folder.draft() as draft:
            row_counts = run_in_parallel(
                draft.spark,
                *(partial(_write_report, draft, *source) for source in sources.items()),
            )
        return dict(zip(sources, row_counts, strict=True))

    def read(self, name: str, sexes: Iterable[str] = standard.SEXES) -> DataFrame:
        """Read a stored report. If it is split by sex, `sexes` selects the outputs to read."""
        return self.folder.latest().read(
            REPORTS[name].schema, *_output_names(name, sexes)
        )

    def stacked(self) -> DataFrame:
        """Union the six count reports into one long-format table, for dashboards that take a single source."""
        reports = {name: self.read(name) for name in COUNTING_REPORTS}
        recorded_phone_use = expr("if(has_person, cell_phone_use, NULL)")
        reports["cell_phone"] = reports["cell_phone"].withColumn(
            "cell_phone_use", recorded_phone_use
        )
        long_reports = (
            to_long_format(df, f"'report_{name}' AS report", name)
            for name, df in reports.items()
        )
        return reduce(DataFrame.union, long_reports)


def to_long_format(df: DataFrame, label_sql: str, name: str) -> DataFrame:
    """Convert a count report to long format: `label_sql`, a numeric key, three string keys and `cases`."""
    numeric_key, string_keys, count_column = COUNTING_REPORTS[name]
    key_exprs = (
        f"string({key}) AS key_{index}"
        for index, key in enumerate([*string_keys, *["NULL"] * 3][:3], start=1)
    )
    return df.selectExpr(
        label_sql,
        f"double({numeric_key}) AS number_key",
        *key_exprs,
        f"{count_column} AS cases",
    )


def _output_names(name: str, sexes: Iterable[str] = standard.SEXES) -> list[str]:
    return [f"{name}_{sex}" for sex in sexes] if REPORTS[name].by_sex else [name]


def _write_report(draft: Draft, name: str, source: DataFrame) -> int:
    report_df = REPORTS[name].compute(source)
    if not REPORTS[name].by_sex:
        return draft.replace(name, report_df)
    draft.clear(*_output_names(name))
    return draft.append_split(
        report_df.withColumn("output", expr(f"'{name}_' || sex")), "output"
    )
