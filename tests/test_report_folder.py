import pytest

from crashline.plans.cleaning import read_incidents
from crashline.reports import standard
from crashline.reports.folder import REPORTS, ReportFolder
from crashline.sinks.scratch import materialize
from tests.comparing import assert_same_rows

CAUSE_REPORTS = ("crash_causes", "cause_frequency", "action_condition_matrix")


@pytest.fixture(scope="module")
def incidents(spark, awkward_dir):
    return materialize(read_incidents(spark, awkward_dir), "incidents")


@pytest.fixture(scope="module")
def one_by_one(incidents):
    causes = standard.cause_counts(incidents)
    return {
        name: REPORTS[name]
        .compute(causes if name in CAUSE_REPORTS else incidents)
        .collect()
        for name in REPORTS
    }


@pytest.mark.parametrize("large", [False, True])
def test_batch_write_matches_individually_computed_reports(
    spark, request, tmp_path, incidents, one_by_one, large
):
    if large:
        request.getfixturevalue("as_if_large")
    folder = ReportFolder(spark, str(tmp_path))
    assert folder.write(incidents) == {
        name: len(rows) for name, rows in one_by_one.items()
    }
    for name, rows in one_by_one.items():
        assert_same_rows(folder.read(name).collect(), rows)
