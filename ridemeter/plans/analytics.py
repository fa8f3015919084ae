"""Business reports, estimates and models over typed trip events."""

from pyspark.sql import DataFrame, SparkSession

from ridemeter.analytics import anomalies, geography, profiles, revenue, sketches
from ridemeter.jobs import training
from ridemeter.models import features, tariffs
from ridemeter.sources.feeds import load
from ridemeter.sources.scratch import create_scratch_dir


def region_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's trip count and percentage of all trips."""
    return profiles.compute_region_distribution(load(spark, data_dir, "trip_events"))


def trip_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feed's time range and the min, max and mean of each measure."""
    return profiles.profile_measures(load(spark, data_dir, "trip_events"))


def measure_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fare, duration and distance histograms per region."""
    return profiles.compute_measure_histograms(load(spark, data_dir, "trip_events"))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue in total and by region, vehicle type and payment method, deduplicating retries."""
    return revenue.compute_daily_revenue(load(spark, data_dir, "trip_events"))


def fare_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each region's hourly average fare with its trailing 24-hour average and the network average."""
    return revenue.compute_fare_trend(load(spark, data_dir, "trip_events"))


def hourly_region_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's top ten regions by trip count, with their ranks in the previous hour."""
    return revenue.rank_regions_by_hour(load(spark, data_dir, "trip_events"))


def origin_destination_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trip count, distance and speed by origin and destination grid cell."""
    return geography.compute_trip_flows(load(spark, data_dir, "trip_events"))


def pickup_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent high-volume pickup cells into hotspots of any shape."""
    return geography.find_pickup_hotspots(load(spark, data_dir, "trip_events"))


def fare_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect trips whose fare per kilometre is an outlier relative to their region's median."""
    return anomalies.detect_fare_anomalies(load(spark, data_dir, "trip_events"))


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in a region's per-minute trip count relative to the preceding hour."""
    return anomalies.detect_volume_anomalies(load(spark, data_dir, "trip_events"))


def fare_alert_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's fare alert threshold, removing outliers until it converges."""
    return anomalies.compute_fare_thresholds(load(spark, data_dir, "trip_events"))


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate duration percentiles per region, daily and overall."""
    return sketches.compute_duration_percentiles(load(spark, data_dir, "trip_events"))


def approx_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct ``trip_id`` and ``driver_id`` counts per region, daily and overall, from stored sketches."""
    daily_sketches = training.store_id_sketches(
        load(spark, data_dir, "trip_events"), create_scratch_dir(spark, "id-sketches")
    )
    return sketches.estimate_distinct_ids_per_period(daily_sketches)


def trip_arrival_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regional activity features over the 15 minutes before each trip event arrived."""
    return features.compute_recent_activity(load(spark, data_dir, "trip_events"))


def fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save each region's tariff: base fare, price per kilometre and price per minute."""
    return training.train_tariffs(
        load(spark, data_dir, "trip_events"), create_scratch_dir(spark, "tariffs")
    )


def tariff_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each region's daily revenue with a tariff fitted on earlier days to detect pricing changes."""
    return tariffs.compute_daily_drift(load(spark, data_dir, "trip_events"))


def duration_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the last day's trip durations with a model trained on earlier trips."""
    scratch_dir = create_scratch_dir(spark, "durations")
    trips = load(spark, data_dir, "trip_events")
    return training.train_durations(
        trips, f"{scratch_dir}/model", f"{scratch_dir}/predictions"
    ).predictions


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a day-ahead forecast against each region's hourly trip counts on the last day."""
    return training.backtest_demand(
        load(spark, data_dir, "trip_events"), create_scratch_dir(spark, "demand")
    ).predictions
