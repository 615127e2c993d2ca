"""Test that models match reference implementations or keep up with simple baselines on held-out days."""

import statistics

import numpy as np
import pandas as pd
import pytest

from gaugeline import schemas
from gaugeline.models import clipping, families, forecast, machines, process, status
from gaugeline.models.linear import LinearModel, compute_moments
from gaugeline.plans import models
from gaugeline.plant import MEASURES, PROBES, PROCESS_SENSORS, WATCHED_PROBE
from gaugeline.sources.tables import create_literal_table, read_table
from tests.support import query_duckdb, assert_rows, at, collect_rows, run_reference_sql

SPLIT_DATE = pd.Timestamp(models.FIRST_SCORED_DAY)
MEASURE_COLUMNS = list(MEASURES)


def load_complete_readings(data_dir):
    readings = run_reference_sql(data_dir, "timed_telemetry").dropna(
        subset="machine_id"
    )
    return readings[np.isfinite(readings[MEASURE_COLUMNS]).all(axis=1)]


def load_process_readings(data_dir):
    sql = "SELECT * REPLACE (timezone('UTC', date_time) AS date_time) FROM process_sensors"
    return query_duckdb(data_dir, sql).to_pandas()


def with_intercept(features):
    return np.column_stack([np.ones(len(features)), features])


def fit_least_squares(features, target):
    return np.linalg.lstsq(with_intercept(features), target)[0]


def rmse(predicted, actual):
    return np.sqrt(np.mean((np.asarray(predicted) - np.asarray(actual)) ** 2))


def make_telemetry_df(spark, rows):
    return create_literal_table(spark, rows, schemas.TELEMETRY)


def compute_clipped_baseline(values):
    retained, iterations = list(values), 0
    while len(retained) > 1:
        mean, stddev = statistics.mean(retained), statistics.stdev(retained)
        inliers = [value for value in retained if abs(value - mean) <= 3 * stddev]
        if len(inliers) == len(retained):
            return len(values), len(retained), iterations, mean, stddev
        retained, iterations = inliers, iterations + 1
    return len(values), 1, iterations, retained[0], None


def expected_baselines(data_dir):
    volts = run_reference_sql(data_dir, "finite_values").query("measure == 'volt'")
    return [
        (machine, *compute_clipped_baseline(values))
        for machine, values in volts.groupby("machine_id").value
    ]


def test_clipped_baselines(spark, any_dir):
    assert_rows(
        models.sigma_clipped_baseline(spark, any_dir), expected_baselines(any_dir)
    )


def test_clipped_baselines_with_hot_keys(spark, awkward_dir, large_scale_paths):
    assert_rows(
        models.sigma_clipped_baseline(spark, awkward_dir),
        expected_baselines(awkward_dir),
    )


@pytest.mark.parametrize("spread_out", [False, True])
def test_sigma_clipping_iterates_until_masked_outliers_are_removed(
    spark, request, spread_out
):
    if spread_out:
        request.getfixturevalue("large_scale_paths")
    volts = {
        "staircase": [float(n % 3) for n in range(70)]
        + [(-10.0) ** n for n in range(2, 14)],
        "constant": [0.1] * 70,
        "constant after a spike": [0.1] * 70 + [5.0],
        "single": [7.0],
    }
    rows = [
        (None, machine, volt, None, None, None)
        for machine, values in volts.items()
        for volt in values
    ]
    expected = [
        (machine, *compute_clipped_baseline(values))
        for machine, values in volts.items()
    ]
    assert expected[0][3] == 12
    assert_rows(clipping.clipped_baselines(make_telemetry_df(spark, rows)), expected)


def test_sigma_clipping_keeps_values_at_exactly_three_sigma_for_any_group_size(spark):
    sizes = [19, 99_991, 100_009]
    sizes_df = create_literal_table(spark, [(size,) for size in sizes], "size int")
    positions_df = sizes_df.selectExpr("size", "explode(sequence(1, size)) AS n")
    volt_expr = "CASE WHEN n = size THEN 170D WHEN n % 18 = 0 THEN 173D WHEN n % 18 = 1 THEN 167D ELSE 170D END"
    telemetry_df = positions_df.selectExpr(
        "string(size) AS machine_id", f"{volt_expr} AS volt"
    ).repartition(5)
    expected = [(str(size), size, size, 0, 170.0, 1.0) for size in sizes]
    assert_rows(clipping.clipped_baselines(telemetry_df), expected, tolerance=0)


def is_well_conditioned(values, num_features, min_rows):
    if len(values) < min_rows or not np.ptp(values, axis=0).all():
        return False
    return np.linalg.det(np.corrcoef(values[:, :num_features].T)) > 1e-6


def test_regressions(spark, any_dir):
    expected = []
    for machine, readings in load_complete_readings(any_dir).groupby("machine_id"):
        values = readings[MEASURE_COLUMNS].to_numpy()
        if is_well_conditioned(values, 3, 10):
            weights = fit_least_squares(values[:, :3], values[:, 3])
            r2 = (
                1
                - rmse(with_intercept(values[:, :3]) @ weights, values[:, 3]) ** 2
                / values[:, 3].var()
            )
            expected.append((machine, len(values), *weights, r2))
    assert_rows(models.vibration_regression(spark, any_dir), expected, tolerance=1e-8)


def test_regression_skips_collinear_machine_and_gives_r2_of_one_for_exact_fit(spark):
    rows = [(None, "collinear", n, 2.0 * n, n % 5, n % 7) for n in range(30)]
    rows += [(None, "exact", n, n % 4, n % 5, 3 + 2 * n - n % 5) for n in range(30)]
    assert_rows(
        machines.fit_regressions(make_telemetry_df(spark, rows)),
        [("exact", 30, 3.0, 2.0, 0.0, -1.0, 1.0)],
    )


def test_stored_regression_monitoring_metrics(spark, any_dir):
    history = {
        machine: rows[MEASURE_COLUMNS].to_numpy()
        for machine, rows in load_complete_readings(any_dir).groupby("machine_id")
    }
    lines = run_reference_sql(any_dir, "decoded_lines")
    lines = lines[np.isfinite(lines[MEASURE_COLUMNS]).all(axis=1)]
    expected = []
    for (machine, day), readings in lines.groupby(
        ["machine_id", lines.event_time.dt.date]
    ):
        training = history.get(machine, [])
        metrics = (None, None)
        if is_well_conditioned(training, 3, 10):
            predicted = with_intercept(
                readings[MEASURE_COLUMNS[:3]]
            ) @ fit_least_squares(training[:, :3], training[:, 3])
            metrics = predicted.mean(), rmse(predicted, readings.vibration)
        expected.append(
            (machine, day, len(readings), readings.vibration.mean(), *metrics)
        )
    assert_rows(
        models.stored_model_monitoring(spark, any_dir), expected, tolerance=1e-7
    )


def expected_anomalies(data_dir):
    expected = []
    for machine, readings in load_complete_readings(data_dir).groupby("machine_id"):
        training = readings[readings.event_time < SPLIT_DATE][
            MEASURE_COLUMNS
        ].to_numpy()
        for time, *values in readings[readings.event_time >= SPLIT_DATE][
            ["datetime", *MEASURE_COLUMNS]
        ].to_numpy():
            score = None
            if is_well_conditioned(training, 4, 20):
                centered = values - training.mean(axis=0)
                score = float(centered @ np.linalg.solve(np.cov(training.T), centered))
            expected.append(
                (
                    machine,
                    time,
                    *values,
                    score,
                    None if score is None else score > 18.47,
                )
            )
    return expected


def test_anomaly_scores(spark, any_dir):
    assert_rows(
        models.telemetry_anomaly_model(spark, any_dir),
        expected_anomalies(any_dir),
        tolerance=1e-8,
    )


def test_anomaly_scores_with_too_many_models_to_broadcast(
    spark, awkward_dir, large_scale_paths
):
    scores_df = models.telemetry_anomaly_model(spark, awkward_dir)
    assert_rows(scores_df, expected_anomalies(awkward_dir), tolerance=1e-8)


def test_principal_components(spark, any_dir):
    values = load_process_readings(any_dir)[list(PROBES)]
    values = values[(values >= 0).all(axis=1)]
    expected = []
    if len(values):
        _, singular_values, eigenvectors = np.linalg.svd(
            (values - values.mean()) / values.std(), full_matrices=False
        )
        for component, singular_value, eigenvector in zip(
            (1, 2, 3), singular_values, eigenvectors
        ):
            eigenvalue = singular_value**2 / (len(values) - 1)
            loadings = eigenvector * np.sign(eigenvector[np.abs(eigenvector).argmax()])
            expected += [
                (component, name, loading, eigenvalue, eigenvalue / 9)
                for name, loading in zip(PROBES, loadings)
            ]
    assert_rows(
        models.process_principal_components(spark, any_dir), expected, tolerance=1e-8
    )


def test_pca_returns_no_components_when_a_probe_is_constant(spark):
    readings_df = create_literal_table(
        spark, [(n, 7) for n in range(5)], "a int, b int"
    )
    assert process.principal_components(readings_df, 2, ["a", "b"]).isEmpty()


def assert_cluster_quality(assignments, means):
    assert sorted(assignments.index) == sorted(means.index)
    if means.empty:
        return
    points = ((means - means.mean()) / means.std(ddof=0)).loc[:, means.nunique() > 1]
    centroids = points.groupby(assignments.cluster).mean()
    assert set(centroids.index) <= set(range(5))
    assert len(centroids) >= min(5, len(means.drop_duplicates()))
    distances = pd.DataFrame(
        {
            n: np.sqrt(((points - centroid) ** 2).sum(axis=1))
            for n, centroid in centroids.iterrows()
        }
    )
    assigned_distances = pd.Series(
        {
            machine: distances.at[machine, cluster]
            for machine, cluster in assignments.cluster.items()
        }
    )
    np.testing.assert_allclose(assignments.distance, assigned_distances, atol=1e-9)
    assert (
        np.mean(assigned_distances[points.index] <= distances.min(axis=1) + 1e-12)
        >= 0.99
    )
    ranked = points.loc[means.sort_values(["rotate", "machine_id"]).index]
    quintile_means = ranked.groupby(
        5 * np.arange(len(ranked)) // len(ranked)
    ).transform("mean")
    assert (assigned_distances**2).sum() <= (
        (ranked - quintile_means) ** 2
    ).to_numpy().sum() + 1e-9


def test_machine_clusters(spark, any_dir):
    readings = load_complete_readings(any_dir).groupby("machine_id")[MEASURE_COLUMNS]
    assignments = (
        models.machine_profile_clusters(spark, any_dir)
        .toArrow()
        .to_pandas()
        .set_index("machine_id")
    )
    assert_cluster_quality(assignments, readings.mean()[readings.size() >= 10])


@pytest.mark.parametrize(
    "speeds", [[1], [1, 2, 4], [1] * 40 + [2, 3, 5, 9], [1] * 10 + [2] * 10]
)
def test_clustering_with_few_or_identical_machines(spark, speeds):
    means = pd.DataFrame(
        {
            "volt": 0.1,
            "rotate": np.array(speeds, float),
            "pressure": 3.0,
            "vibration": 4.0,
        }
    )
    means.index = pd.Index([f"m{n}" for n in range(len(speeds))], name="machine_id")
    _, assignments_df = families.cluster_machines(
        spark.createDataFrame(means.reset_index())
    )
    assert_cluster_quality(
        assignments_df.toArrow().to_pandas().set_index("machine_id"), means
    )


def test_saved_cluster_model_reproduces_training_assignments(spark, tiny_dir, tmp_path):
    means_df = families.machine_means(read_table(spark, tiny_dir, "telemetry"))
    model, assignments_df = families.cluster_machines(means_df)
    model.save(spark, str(tmp_path))
    assert_rows(
        families.ClusterModel.load(spark, str(tmp_path)).place(means_df), assignments_df
    )


def test_forecast_rmse_is_comparable_to_lag_one_regression(spark, any_dir):
    readings = run_reference_sql(any_dir, "timed_telemetry")
    readings = readings[np.isfinite(readings.vibration)]
    hourly = (
        readings.groupby(["machine_id", readings.event_time.dt.floor("h")])
        .vibration.mean()
        .reset_index()
    )
    lagged = hourly.assign(event_time=hourly.event_time + pd.Timedelta(hours=1))
    samples = hourly.merge(
        lagged, on=["machine_id", "event_time"], suffixes=("", "_before")
    )
    training = samples[samples.event_time < SPLIT_DATE]
    held_out = samples[samples.event_time >= SPLIT_DATE]

    result = collect_rows(models.vibration_forecast(spark, any_dir))
    expected = [
        (machine, hour.to_pydatetime(), actual)
        for machine, hour, actual, _ in held_out.to_numpy()
    ]
    assert_rows([row[:3] for row in result], expected)
    if result:
        baseline = with_intercept(held_out.vibration_before) @ fit_least_squares(
            training.vibration_before, training.vibration
        )
        assert rmse(*zip(*(row[2:] for row in result))) <= 1.05 * rmse(
            baseline, held_out.vibration
        )


def test_forecast_has_no_leakage_from_current_or_future_hours(spark, tiny_dir):
    model = forecast.train_forecast(
        forecast.build_hourly_features(read_table(spark, tiny_dir, "telemetry"))
    )

    def predict_third_hour(vibrations):
        rows = [
            (str(at(3600 * hour)), "m", None, None, None, vibration)
            for hour, vibration in enumerate(vibrations)
        ]
        return sorted(
            collect_rows(
                forecast.forecast(
                    forecast.build_hourly_features(make_telemetry_df(spark, rows)),
                    model,
                )
            )
        )[1][3]

    assert predict_third_hour([40, 42, 41, 40]) == predict_third_hour([40, 42, 999, -5])


def test_soft_sensor_rmse_is_comparable_to_least_squares(spark, any_dir):
    readings = load_process_readings(any_dir)
    sensors = readings[list(PROCESS_SENSORS)].astype(float)
    valid = sensors.where(np.isfinite(sensors) & (sensors >= 0)).dropna(
        subset=WATCHED_PROBE
    )
    timestamps = readings.date_time[valid.index]
    training = valid[timestamps < SPLIT_DATE]
    training, held_out = training.fillna(training.mean()), valid[
        timestamps >= SPLIT_DATE
    ].fillna(training.mean())

    result = models.process_soft_sensor(spark, any_dir).toArrow().to_pandas()
    assert len(result) == (readings.date_time >= SPLIT_DATE).sum()
    if len(result):
        assert np.isfinite(result.predicted).all()
        baseline = with_intercept(held_out.iloc[:, 1:]) @ fit_least_squares(
            training.iloc[:, 1:], training[WATCHED_PROBE]
        )
        labeled = result[result[WATCHED_PROBE] >= 0]
        assert rmse(labeled.predicted, labeled[WATCHED_PROBE]) <= 1.1 * rmse(
            baseline, held_out[WATCHED_PROBE]
        )


def test_saved_soft_sensor_does_not_use_target_probe(spark, tiny_dir, tmp_path):
    readings_df = read_table(spark, tiny_dir, "process_sensors")
    model = process.train_soft_sensor(readings_df)
    model.save(spark, str(tmp_path))
    without_target_df = process.apply_soft_sensor(
        readings_df.drop(WATCHED_PROBE), LinearModel.load(spark, str(tmp_path))
    )
    assert_rows(
        without_target_df,
        process.apply_soft_sensor(readings_df, model).drop(WATCHED_PROBE),
    )


def test_soft_sensor_without_training_rows_predicts_null(spark, tiny_dir):
    readings_df = read_table(spark, tiny_dir, "process_sensors")
    scored_df = process.apply_soft_sensor(
        readings_df, process.train_soft_sensor(readings_df.where("false"))
    )
    assert collect_rows(scored_df.select("predicted").distinct()) == [(None,)]


def test_least_squares_handles_constant_collinear_and_offset_features(spark):
    df = spark.range(50).selectExpr(
        "1e9 + id AS a", "2e9 + 2 * id AS b", "0.1D AS c", "3D * id + 1 AS y"
    )
    model = LinearModel.fit(compute_moments(df, ["a", "b", "c", "y"]), ["a", "b", "c"])
    assert df.selectExpr(f"max(abs(y - {model.prediction()}))").first()[0] < 1e-6


def log_loss(labels, probability):
    return -np.mean(np.log(np.where(labels.astype(bool), probability, 1 - probability)))


def test_classifier_log_loss_is_comparable_to_per_type_base_rate(spark, any_dir):
    events = run_reference_sql(any_dir, "floor_events").drop_duplicates("record_id")
    events["kind"] = events.data_type.map(repr)
    held_out = events[events.date_start >= SPLIT_DATE]

    result = models.production_status_classifier(spark, any_dir).toArrow().to_pandas()
    compared_columns = ["record_id", "prod_status"]
    assert_rows(
        result[compared_columns].itertuples(index=False),
        held_out[compared_columns].itertuples(index=False),
    )
    if len(result):
        assert result.probability.between(0, 1, inclusive="neither").all()
        assert (result.predicted == (result.probability >= 0.5)).all()
        labels_by_type = (
            events[events.date_start < SPLIT_DATE]
            .dropna(subset="prod_status")
            .groupby("kind")
            .prod_status
        )
        base_rates = ((labels_by_type.sum() + 1) / (labels_by_type.size() + 2)).astype(
            float
        )
        labeled_events = held_out.dropna(subset="prod_status")
        labeled_result = result.dropna(subset="prod_status")
        baseline_loss = log_loss(
            labeled_events.prod_status, labeled_events.kind.map(base_rates).fillna(0.5)
        )
        assert (
            log_loss(labeled_result.prod_status, labeled_result.probability)
            <= 1.02 * baseline_loss
        )


def test_classifier_learns_per_line_effects_at_high_cardinality(spark):
    null_columns = [
        "string(NULL) AS data_type",
        "int(NULL) AS data_quantity",
        "timestamp(NULL) AS date_start",
    ]
    events_df = spark.range(240_000).selectExpr(
        "id % 60000 AS line_id", "id % 2 = 0 AS prod_status", *null_columns
    )
    events_df = events_df.withColumn("date_finish", events_df.date_start)
    assert (
        status.StatusModel.train(events_df)
        .score(events_df)
        .where("predicted != prod_status")
        .isEmpty()
    )


@pytest.mark.parametrize("folder", ["plant_dir", "awkward_dir"])
def test_saved_classifier_scores_unseen_events_without_using_label(
    spark, request, tmp_path, folder
):
    events_df = status.deduplicate_events(
        read_table(spark, request.getfixturevalue(folder), "shop_floor")
    )
    status.StatusModel.train(events_df).save(spark, str(tmp_path))
    model = status.StatusModel.load(spark, str(tmp_path))
    unseen_rows = [
        ("a", label, "never seen", 10**12, at(9), at(0), -4)
        for label in (True, False, None)
    ]
    scored_df = model.score(create_literal_table(spark, unseen_rows, events_df.schema))
    [(probability,)] = collect_rows(scored_df.select("probability").distinct())
    assert 0 < probability < 1
