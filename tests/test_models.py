import json
from collections import Counter
from datetime import date, timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from crashline.models import queries
from crashline.models.ages import impute_ages
from crashline.models.causes import suggest_causes, with_suggestion
from crashline.models.forecast import forecast_beats
from crashline.models.injury_odds import TERMS, fit_injury_odds
from crashline.models.injury_risk import predict_injury_risk
from crashline.models.scenarios import assign_scenarios
from crashline.models.training import load_model
from crashline.plans.cleaning import dated, read_incidents
from crashline.schemas import INCIDENTS
from crashline.sources.tables import read_crashes, read_people
from crashline.statements import statement
from tests.comparing import open_tables
from tests.samples import make_crash, make_df, table, values

EARLY_CUTOFF = date(2000, 1, 1)


def test_injury_risk_ranks_holdout_without_label_leakage(spark, sample_dir, tmp_path):
    incidents = read_incidents(spark, sample_dir)
    scored = predict_injury_risk(incidents, tmp_path / "first")
    holdout = scored.rows.select("injured", "risk").toPandas()
    labeled = open_tables(sample_dir).sql(statement("graded_incidents")).df()
    assert len(holdout) == (labeled.crash_date >= "2025-01-01").sum() >= 2000

    positives = holdout.injured.sum()
    auc = (holdout.risk.rank()[holdout.injured].mean() - (positives + 1) / 2) / (
        len(holdout) - positives
    )
    assert auc >= 0.72
    assert abs(holdout.risk.mean() - holdout.injured.mean()) <= 0.04
    assert scored.quality["area_under_roc"] == pytest.approx(auc, abs=0.002)
    assert (
        json.loads((tmp_path / "first" / "quality.json").read_text()) == scored.quality
    )

    flipped = "if(year(crash_date) >= 2025 AND injury_classification = 'NONE', 'FATAL', injury_classification)"
    rescored = predict_injury_risk(
        incidents.withColumn("injury_classification", expr(flipped)),
        tmp_path / "second",
    )
    assert values(rescored.rows, "risk") == values(scored.rows, "risk")


@pytest.mark.parametrize(("outcome", "risk"), [("NONE", 0), ("FATAL", 1)])
def test_injury_risk_handles_single_class(spark, awkward_dir, tmp_path, outcome, risk):
    incidents = read_incidents(spark, awkward_dir).where(
        col("injury_classification") == outcome
    )
    assert set(values(predict_injury_risk(incidents, tmp_path).rows, "risk")) == {risk}


def test_suggested_causes_beat_majority_class_baseline(spark, sample_dir, tmp_path):
    crashes = read_crashes(spark, sample_dir)
    scored = suggest_causes(crashes, tmp_path)
    predictions = scored.rows.toPandas()
    training = crashes.join(scored.rows, "row_id", "left_anti")
    assert dated(training).where("year(crash_date) < 2025").count() == training.count()
    cause_counts = Counter(values(training, "prim_contributory_cause"))
    assert not {None, "", "No Data", "UNDETERMINED"} & set(cause_counts)
    assert (
        set(predictions.suggested_cause) <= set(cause_counts)
        and predictions.confidence.between(0, 1).all()
    )

    labeled = predictions.dropna(subset="recorded_cause")
    accuracy = (labeled.suggested_cause == labeled.recorded_cause).mean()
    assert (
        accuracy
        >= (labeled.recorded_cause == cause_counts.most_common(1)[0][0]).mean() + 0.2
    )
    training_stats = {"training_rows": cause_counts.total(), "left_out": 0}
    assert scored.quality == {
        "rows": len(labeled),
        "accuracy": pytest.approx(accuracy),
        **training_stats,
    }

    unseen = table(
        spark,
        "crash_events",
        make_crash("blank"),
        make_crash("new", first_crash_type="NEVER SEEN"),
    )
    assert set(
        values(with_suggestion(unseen, load_model(tmp_path)), "suggested_cause")
    ) <= set(cause_counts)


def test_imputed_ages_beat_training_mean_baseline(spark, sample_dir, tmp_path):
    scored = impute_ages(read_people(spark, sample_dir), tmp_path)
    predictions = scored.rows.toPandas()
    people = open_tables(sample_dir).sql(statement("typed_people")).df()
    training = people[
        people.age_no.between(0, 120) & (people.crash_date < "2025-01-01")
    ]
    assert len(predictions) == len(people) - len(training)
    assert predictions.estimated_age.between(0, 120).all()
    mse = ((predictions.estimated_age - predictions.recorded_age) ** 2).mean()
    assert (
        mse <= 0.92 * ((training.age_no.mean() - predictions.recorded_age) ** 2).mean()
    )
    assert scored.quality["mean_squared_error"] == pytest.approx(mse)


def test_models_handle_constant_labels(spark, awkward_dir, tmp_path):
    people = read_people(spark, awkward_dir).withColumn("age", lit("34"))
    assert set(
        values(impute_ages(people, tmp_path / "ages").rows, "estimated_age")
    ) == {34}
    crashes = read_crashes(spark, awkward_dir).withColumn(
        "prim_contributory_cause", lit("ICE")
    )
    predictions = suggest_causes(crashes, tmp_path / "causes").rows
    assert set(values(predictions, "suggested_cause", "confidence")) == {("ICE", 1)}


def test_predictions_are_null_without_training_rows(spark, awkward_dir, tmp_path):
    results = {
        "risk": predict_injury_risk(
            read_incidents(spark, awkward_dir), tmp_path / "risk", EARLY_CUTOFF
        ),
        "suggested_cause": suggest_causes(
            read_crashes(spark, awkward_dir), tmp_path / "causes", EARLY_CUTOFF
        ),
        "estimated_age": impute_ages(
            read_people(spark, awkward_dir), tmp_path / "ages", EARLY_CUTOFF
        ),
    }
    assert all(
        set(values(scored.rows, prediction_col)) == {None}
        for prediction_col, scored in results.items()
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_injury_odds_minimize_regularized_loss(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows_by_term = {
        row.term: row for row in queries.injury_odds_model(spark, data_dir).collect()
    }
    people = (
        open_tables(data_dir)
        .sql(statement("graded_incidents"))
        .df()
        .query("0 <= age <= 120")
    )
    features = {
        "intercept": np.ones(len(people)),
        "age_decades": people.age / 10,
        "male": people.sex == "M",
        "no_equipment": people.safety_equipment == "NONE",
        "phone": people.cell_phone_use == "Y",
        "impaired": people.physical_condition == "IMPAIRED",
        "speeding": people.driver_action == "SPEEDING",
        "daylight": people.lighting_condition == "DAYLIGHT",
        "clear": people.weather_condition == "CLEAR",
    }
    assert {term: row.cases for term, row in rows_by_term.items()} == dict.fromkeys(
        features, len(people)
    )
    design_matrix = np.column_stack(list(features.values())).astype(float)
    coefficients = np.log([rows_by_term[term].odds_ratio for term in features])
    residuals = 1 / (
        1 + np.exp(-design_matrix @ coefficients)
    ) - people.is_injured.to_numpy(float)
    assert design_matrix.T @ residuals + [0, *coefficients[1:]] == pytest.approx(
        0, abs=1e-7
    )


def test_injury_odds_are_null_without_both_classes(spark, awkward_dir, empty_dir):
    uninjured = read_incidents(spark, awkward_dir).where(
        "injury_classification = 'NONE'"
    )
    assert values(fit_injury_odds(uninjured), "odds_ratio") == [None] * len(TERMS)
    assert values(
        queries.injury_odds_model(spark, empty_dir), "odds_ratio", "cases"
    ) == [(None, 0)] * len(TERMS)


def test_forecast_error_is_comparable_to_yearly_mean_baseline(spark, sample_dir):
    crashes = read_crashes(spark, sample_dir)
    result = forecast_beats(crashes).toPandas()
    history = dated(crashes).where(
        "beat_of_occurrence != '' AND date(crash_date) < '2025-12-01'"
    )
    last_year_counts = Counter(
        values(
            history.where("datediff('2025-12-01', crash_date) <= 364"),
            "beat_of_occurrence",
        )
    )
    yearly_mean = result.beat_of_occurrence.map(last_year_counts) / 364
    assert len(result) == 28 * len(set(values(history, "beat_of_occurrence")))
    assert result.actual.sum() / 2 <= result.forecast.sum() <= result.actual.sum() * 2
    assert ((result.forecast - result.actual) ** 2).sum() <= 1.15 * (
        (yearly_mean - result.actual) ** 2
    ).sum()
    assert values(
        forecast_beats(crashes.where("crash_date < '2025-12'")), "forecast"
    ) == sorted(result.forecast)


def test_forecast_learns_weekly_seasonality_from_short_history(spark, empty_dir):
    mondays = [
        date(2025, 12, 1) - timedelta(weeks=weeks_ago)
        for weeks_ago in range(1, 11)
        for _ in range(700)
    ]
    rows = (
        make_crash(f"r{i}", crash_date=str(day), beat_of_occurrence="1")
        for i, day in enumerate(mondays)
    )
    crashes = table(spark, "crash_events", *rows)
    forecasts = [
        forecast
        for _, forecast in values(
            forecast_beats(crashes, days=7), "crash_day", "forecast"
        )
    ]
    assert forecasts[0] > 600 and sum(forecasts) == pytest.approx(700)
    assert queries.forecast_beat_crashes(spark, empty_dir).isEmpty()


def test_forecast_uses_full_history_with_yearly_decay(spark):
    def get_forecasts(*days_ago):
        beat_days = [
            (beat, date(2025, 12, 1) - timedelta(offset))
            for beat, offset in enumerate(days_ago)
        ]
        rows = (
            make_crash(f"r{beat}", crash_date=str(day), beat_of_occurrence=str(beat))
            for beat, day in beat_days
        )
        result = forecast_beats(table(spark, "crash_events", *rows), days=1)
        return [
            forecast for _, forecast in values(result, "beat_of_occurrence", "forecast")
        ]

    recent, older, oldest = get_forecasts(100, 500, 900)
    assert recent == 2 * older == 4 * oldest > 0
    # A crash 730 days before the forecast start is in the seasonal window; 737 days is the same weekday but outside it.
    assert get_forecasts(100, 730, 900)[0] > get_forecasts(100, 737, 900)[0]


def test_rows_excluded_by_cause_limit_are_reported(spark, tmp_path):
    rows = (
        make_crash(str(i), None, "2024-01-01", prim_contributory_cause=cause)
        for i, cause in enumerate("AAABBC")
    )
    crashes = table(spark, "crash_events", *rows)
    for max_causes, excluded_count in {2: 1, 5: 0}.items():
        suggest_causes(crashes, tmp_path / str(max_causes), most_causes=max_causes)
        metrics = json.loads((tmp_path / str(max_causes) / "quality.json").read_text())
        assert (metrics["training_rows"], metrics["left_out"]) == (6, excluded_count)


def test_scenarios_recover_driver_behavior_pattern_when_all_combinations_occur(spark):
    categories = {
        "crash_hour": (12, 7, 1),
        "weather_condition": ("CLEAR", "RAIN", "FOG"),
        "lighting_condition": ("DAYLIGHT", "DUSK", "DARKNESS"),
        "driver_action": ("NONE", "TEXTING", "SPEEDING"),
        "physical_condition": ("NORMAL", "ILL", "IMPAIRED"),
    }
    # Each column's first value is four times as frequent as each of its other values.
    modes = {levels[0] for levels in categories.values()}
    rows = [
        row
        for row in product(*categories.values())
        for _ in range(4 ** len(modes.intersection(row)))
    ]
    rows += [(1, "CLEAR", "DARKNESS", "SPEEDING", "IMPAIRED")] * 800
    incidents = make_df(
        spark, [dict(zip(categories, row, strict=True)) for row in rows], INCIDENTS
    )
    expected = "driver_action: SPEEDING; lighting_condition: DARKNESS; physical_condition: IMPAIRED; time_of_day: NIGHT"
    assert expected in values(
        assign_scenarios(incidents, scenarios=6).select("scenario").distinct(),
        "scenario",
    )


def test_scenarios_recover_synthetic_clusters(spark):
    columns = (
        "crash_hour",
        "weather_condition",
        "prim_contributory_cause",
        "lighting_condition",
        "driver_action",
    )
    night = (1, "CLEAR", "SPEEDING", "DUSK", "No Data")
    rush_hour = (17, "RAIN", "TAILGATING", "DUSK", None)
    rows = [
        *[night] * 30,
        (1, "FOG", *night[2:]),
        *[rush_hour] * 50,
        (99, *rush_hour[1:]),
    ]
    incidents = make_df(
        spark, [dict(zip(columns, row, strict=True)) for row in rows], INCIDENTS
    )
    assigned = assign_scenarios(incidents, scenarios=2)
    assert Counter(values(assigned, "scenario_no", "scenario", "scenario_cases")) == {
        (
            1,
            "prim_contributory_cause: TAILGATING; time_of_day: AFTERNOON; weather_condition: RAIN",
            51,
        ): 51,
        (
            2,
            "prim_contributory_cause: SPEEDING; time_of_day: NIGHT; weather_condition: CLEAR",
            31,
        ): 31,
    }
    assert Counter(values(assigned, "typicality")) == {1: 80, 2 / 3: 2}


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_every_incident_is_assigned_a_scenario(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    cluster_sizes = Counter(
        values(
            queries.crash_scenario_clusters(spark, data_dir),
            "scenario_no",
            "scenario_cases",
        )
    )
    assert cluster_sizes.total() == read_incidents(spark, data_dir).count()
    assert all(cases == count for (_, cases), count in cluster_sizes.items())


def test_single_incident_yields_single_scenario(spark):
    incident = make_df(
        spark, [{"crash_hour": 7, "weather_condition": "UNKNOWN"}], INCIDENTS
    )
    assert values(assign_scenarios(incident), "scenario_no", "scenario") == [
        (1, "time_of_day: MORNING")
    ]
