"""Test the ML models for prediction coverage, holdout accuracy and data leakage."""

from datetime import timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from civicflow.functions.times import parse_event_time
from civicflow.models import (
    air_quality,
    arrival_time,
    gridlock_warning,
    load_shapes,
    ward_load,
)
from civicflow.models.fitting import DEFAULT_CUTOFF
from civicflow.sources.tables import read_table
from tests.compare import to_arrow_table, fetch_rows, rows
from tests.records import at, make_dataframe, make_meter_reading

CUTOFF_SQL = "timestamp '2025-10-03'"

# Model name -> (model function, input table, prediction column, prediction upper bound).
MODELS = {
    "load": (ward_load.next_day_load, "smart_meters", "predicted_kwh", np.inf),
    "index": (air_quality.imputed_indices, "air_quality", "predicted_aqi", 500),
    "air": (air_quality.next_hour_aqi, "air_quality", "predicted_aqi", 500),
    "gridlock": (gridlock_warning.gridlock_chances, "traffic_signals", "risk", 1),
    "arrival": (arrival_time.remaining_times, "bus_gps", "predicted_sec", np.inf),
}


@pytest.fixture
def city(sample_data: Path) -> str:
    return str(sample_data / "sf0.1")


def relative_mae(actual: np.ndarray, predicted: np.ndarray, baseline: object) -> float:
    return np.abs(actual - predicted).mean() / np.abs(actual - baseline).mean()


def test_ward_load_forecast_beats_baseline(spark: SparkSession, city: str):
    sql = f"""
        WITH hours AS (SELECT ward_id, date_trunc('hour', ts) AS start, sum(kwh_reading) AS kwh
                       FROM meters WHERE ward_id IS NOT NULL AND kwh_reading IS NOT NULL
                       GROUP BY ALL)
        SELECT ward_id, start, kwh, usual
        FROM (SELECT ward_id, avg(kwh) AS usual FROM hours WHERE start < {CUTOFF_SQL} GROUP BY ALL)
        CROSS JOIN range({CUTOFF_SQL}, {CUTOFF_SQL} + INTERVAL 1 DAY, INTERVAL 1 HOUR) day(start)
        LEFT JOIN hours USING (ward_id, start) ORDER BY 1, 2"""
    wards, hours, actual, train_means = zip(*fetch_rows(city, sql))
    forecast_df = ward_load.ward_load_forecast(spark, city).orderBy(
        "ward_id", "hour_start"
    )
    result = to_arrow_table(forecast_df).to_pydict()
    assert (result["ward_id"], result["hour_start"]) == (list(wards), list(hours))
    assert result["actual_kwh"] == pytest.approx(actual)
    errors = np.abs(np.array(actual, float) - [result["predicted_kwh"], train_means])
    model_error, baseline_error = np.nanmedian(errors, axis=1)
    assert model_error <= 0.6 * baseline_error


def test_aqi_imputation_beats_baseline(spark: SparkSession, city: str):
    labeled_clause = (
        "FROM air WHERE pm25 IS NOT NULL AND aqi BETWEEN 0 AND 500 AND arrived_at"
    )
    expected_sql = f"""
        SELECT rec_id, 'test', aqi {labeled_clause} >= {CUTOFF_SQL}
        UNION ALL SELECT rec_id, 'fill', aqi FROM air WHERE pm25 IS NOT NULL AND aqi IS NULL"""
    ((train_mean,),) = fetch_rows(
        city, f"SELECT avg(aqi) {labeled_clause} < {CUTOFF_SQL}"
    )
    result_df = air_quality.aqi_imputation(spark, city)
    assert sorted(result_df.drop("predicted_aqi").collect()) == sorted(
        fetch_rows(city, expected_sql)
    )
    test_pdf = result_df.where("usage = 'test'").toPandas()
    assert relative_mae(test_pdf.aqi, test_pdf.predicted_aqi, train_mean) <= 0.4


def test_next_hour_aqi_forecast_beats_baselines(spark: SparkSession, city: str):
    sql = """
        SELECT zone_id, date_trunc('hour', ts), avg(aqi) FROM air
        WHERE zone_id IS NOT NULL AND ts IS NOT NULL AND aqi BETWEEN 0 AND 500 GROUP BY ALL"""
    hourly_means = {(zone, hour): mean for zone, hour, mean in fetch_rows(city, sql)}
    cutoff = DEFAULT_CUTOFF.replace(tzinfo=None)
    expected = [
        (zone, hour, mean, hourly_means[zone, prev_hour])
        for (zone, hour), mean in hourly_means.items()
        if hour >= cutoff
        and (zone, prev_hour := hour - timedelta(hours=1)) in hourly_means
    ]
    result = rows(air_quality.zone_aqi_forecast(spark, city))
    assert sorted(row[:4] for row in result) == sorted(expected)
    actual, previous, predicted = np.array([row[2:] for row in result]).T
    train_mean = np.mean(
        [mean for (_, hour), mean in hourly_means.items() if hour < cutoff]
    )
    assert relative_mae(actual, predicted, train_mean) <= 0.6
    assert relative_mae(actual, predicted, previous) <= 1


def test_gridlock_risk_meets_auc_threshold(spark: SparkSession, city: str):
    expected_sql = f"""
        SELECT rec_id, junction_id, bool_or(cycles >= 3) OVER ahead FROM jam_runs
        WINDOW ahead AS (PARTITION BY junction_id ORDER BY arrived_at, rec_id
                         ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING)
        QUALIFY count(*) OVER ahead = 5 AND avg_wait_sec <= 180 AND arrived_at >= {CUTOFF_SQL}"""
    result = gridlock_warning.gridlock_risk(spark, city).collect()
    assert sorted(row[:3] for row in result) == sorted(fetch_rows(city, expected_sql))
    negative_scores = np.sort([row.risk for row in result if not row.gridlock_ahead])
    positive_ranks = np.searchsorted(
        negative_scores, [row.risk for row in result if row.gridlock_ahead]
    )
    assert positive_ranks.mean() / len(negative_scores) >= 0.85


def test_bus_eta_model_beats_baseline(spark: SparkSession, city: str):
    trips_cte = """
        WITH ends AS (
            SELECT *, (lag(ts) OVER track >= ts - INTERVAL 10 MINUTE) IS NOT TRUE AS opens,
                   (lead(ts) OVER track <= ts + INTERVAL 10 MINUTE) IS NOT TRUE AS closes
            FROM bus WHERE ts IS NOT NULL AND bus_id IS NOT NULL AND route_id IS NOT NULL
            WINDOW track AS (PARTITION BY bus_id, route_id ORDER BY ts)
        ), on_trips AS (
            SELECT rec_id, max(ts) FILTER (opens) OVER (track ORDER BY ts) AS started,
                   min(ts) FILTER (closes) OVER (track ORDER BY ts DESC) AS ended,
                   (epoch_us(ended) - epoch_us(ts)) / 1e6 AS remaining
            FROM ends WINDOW track AS (PARTITION BY bus_id, route_id)
        )"""
    expected_sql = f"{trips_cte} SELECT rec_id, remaining FROM on_trips WHERE started >= {CUTOFF_SQL}"
    ((train_mean,),) = fetch_rows(
        city,
        f"{trips_cte} SELECT avg(remaining) FROM on_trips WHERE ended < {CUTOFF_SQL}",
    )
    result_pdf = arrival_time.bus_eta_model(spark, city).toPandas()
    assert sorted(zip(result_pdf.rec_id, result_pdf.remaining_sec)) == sorted(
        fetch_rows(city, expected_sql)
    )
    assert (
        relative_mae(result_pdf.remaining_sec, result_pdf.predicted_sec, train_mean)
        <= 0.8
    )


def test_load_profiles_are_assigned_to_nearest_centroid(
    spark: SparkSession, city: str, tmp_path: Path
):
    sql = """
        SELECT meter_id, sum(readings), list(kwh ORDER BY hour)
        FROM (SELECT meter_id, hour(ts) AS hour, avg(kwh_reading) AS kwh, count(*) AS readings
              FROM meters WHERE meter_id IS NOT NULL AND kwh_reading IS NOT NULL AND ts IS NOT NULL
              GROUP BY ALL)
        GROUP BY 1 HAVING count(*) = 24 AND sum(kwh) > 0 ORDER BY 1"""
    meter_ids, reading_counts, hourly_means = zip(*fetch_rows(city, sql))
    profiles = np.array(hourly_means) / np.sum(hourly_means, axis=1, keepdims=True)
    table = load_shapes.centroid_table(spark, str(tmp_path))
    clustered_df = load_shapes.cluster_meters(
        read_table(spark, city, "smart_meters"), table
    )
    result_pdf = clustered_df.orderBy("meter_id").toPandas()
    assert (tuple(result_pdf.meter_id), tuple(result_pdf.readings)) == (
        meter_ids,
        reading_counts,
    )

    centroids_pdf = table.read().orderBy("cluster_no", "hour_of_day").toPandas()
    distances = np.linalg.norm(
        profiles[:, None] - centroids_pdf.share.to_numpy().reshape(-1, 24), axis=2
    )
    assert list(result_pdf.cluster_no) == list(distances.argmin(axis=1))
    assert list(result_pdf.distance) == pytest.approx(distances.min(axis=1))
    assert (result_pdf.distance**2).sum() <= 0.5 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()
    rerun_pdf = (
        load_shapes.meter_load_clusters(spark, city).orderBy("meter_id").toPandas()
    )
    assert list(rerun_pdf.cluster_no) == list(result_pdf.cluster_no)


def test_meters_with_same_load_shape_share_a_cluster(
    spark: SparkSession, tmp_path: Path
):
    scale_by_meter = {"small": 1.0, "": 1024.0, "idle": 0.0, None: 1.0}
    readings = [
        make_meter_reading(hour * 3600, meter_id=meter_id, kwh_reading=scale * hour)
        for meter_id, scale in scale_by_meter.items()
        for hour in range(24)
    ]
    table = load_shapes.centroid_table(spark, str(tmp_path))
    result_df = load_shapes.cluster_meters(
        make_dataframe(spark, "smart_meters", [*readings, make_meter_reading(0)]), table
    )
    assert rows(result_df.select("meter_id", "cluster_no")) == [("", 0), ("small", 0)]


@pytest.mark.parametrize("name", MODELS)
def test_edge_case_predictions_are_within_bounds(
    spark: SparkSession, odd_city: str, name: str
):
    model, table, prediction_col, upper_bound = MODELS[name]
    cutoff = at(400) if name == "arrival" else at(3600)
    predictions = model(read_table(spark, odd_city, table), cutoff).toPandas()[
        prediction_col
    ]
    assert len(predictions) > 0
    assert np.isfinite(predictions).all() and predictions.between(0, upper_bound).all()


@pytest.mark.parametrize("name", MODELS)
def test_predictions_do_not_depend_on_future_records(
    spark: SparkSession, city: str, name: str
):
    model, table, prediction_col, _ = MODELS[name]

    def collect_predictions(df: DataFrame) -> set[tuple]:
        result_df = model(df, DEFAULT_CUTOFF)
        keys = ["rec_id"] if "rec_id" in result_df.columns else result_df.columns[:2]
        return set(result_df.select(*keys, prediction_col).collect())

    full_df = read_table(spark, city, table)
    time_col = (
        col("arrived_at")
        if name in ("index", "gridlock")
        else parse_event_time("event_time")
    )
    truncated_df = full_df.where(
        time_col < lit(DEFAULT_CUTOFF + timedelta(hours=12, minutes=20))
    )
    assert (
        set()
        < collect_predictions(truncated_df.repartition(5))
        <= collect_predictions(full_df)
    )
