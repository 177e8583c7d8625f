"""Plans for network operations, customer programmes, revenue assurance and reliability."""

from pyspark.sql import DataFrame, SparkSession

from wattledger.models import classifiers, clustering
from wattledger.operators import customers, dimensions, network, sketches, supply
from wattledger.sources import tables
from wattledger.sources.snapshot import Snapshot


def _read_silver(spark: SparkSession, folder: str) -> DataFrame:
    return Snapshot(spark, folder).read(tables.SILVER)


def network_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find the peak load interval for each feeder and transformer."""
    return network.network_peaks(_read_silver(spark, folder))


def peak_contributors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five meters by demand during each feeder's peak."""
    return network.peak_contributors(_read_silver(spark, folder))


def feeder_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate stored forecasts by each meter's point-in-time feeder assignment."""
    snapshot = Snapshot(spark, folder)
    return network.feeder_forecast(
        snapshot.read(tables.PREDICTIONS), snapshot.read(tables.SILVER)
    )


def outage_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Group consecutive outage intervals into episodes for each transformer."""
    return supply.outage_episodes(_read_silver(spark, folder))


def reliability_indices(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily interruption frequency and duration indices for each feeder."""
    return supply.reliability_indices(_read_silver(spark, folder))


def voltage_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily voltage range and sag and swell counts for each transformer."""
    return supply.voltage_quality(_read_silver(spark, folder))


def device_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each device's history of meter, service point and firmware changes."""
    return dimensions.device_history(_read_silver(spark, folder))


def event_codes_by_firmware(spark: SparkSession, folder: str) -> DataFrame:
    """Compute device and measurement code rates by firmware version to detect faulty rollouts."""
    return dimensions.event_codes_by_firmware(_read_silver(spark, folder))


def segment_load_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekday and weekend load profiles for each customer segment."""
    return customers.segment_load_profiles(_read_silver(spark, folder))


def tariff_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Sum energy by time-of-use band and count mislabelled readings for each service point."""
    return customers.tariff_usage(_read_silver(spark, folder))


def load_shape_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster meters by daily load shape, independent of total consumption."""
    return clustering.cluster_shapes(customers.load_shapes(_read_silver(spark, folder)))


def revenue_assurance_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Return meters with tamper signals or suspect readings."""
    return customers.revenue_assurance_signals(_read_silver(spark, folder))


def unusual_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Find readings that are outliers relative to the meter's preceding day."""
    return customers.unusual_intervals(_read_silver(spark, folder))


def tamper_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Score the latest 20% of readings for tampering, using a model trained on the rest."""
    return classifiers.tamper_scores(_read_silver(spark, folder))


def outage_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Score the latest 20% of readings for outage risk, using a model trained on the rest."""
    return classifiers.outage_scores(_read_silver(spark, folder))


def approx_active_meters(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct reporting meters by day and region, with totals."""
    return sketches.approx_active_meters(_read_silver(spark, folder))


def approx_feeder_demand_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper quantiles of meter demand for each feeder."""
    return sketches.approx_feeder_demand_quantiles(_read_silver(spark, folder))


def approx_ingest_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate ingestion latency by day and region, and compare it with the freshness target."""
    return sketches.approx_ingest_latency(_read_silver(spark, folder))
