"""Spatial queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from crashline.plans.cleaning import read_incidents
from crashline.sources.tables import read_crashes
from crashline.spatial import areas, hotspots, maps, related, streets


def map_tile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per map tile at zoom levels 8 to 16."""
    return maps.tile_counts(read_incidents(spark, data_dir))


def sample_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted, stratified sample of crash locations that keeps sparse areas visible."""
    return maps.sample_points(read_crashes(spark, data_dir))


def hotspot_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a hotspot score for each grid cell from the crash counts in and around it."""
    return hotspots.hotspot_scores(read_crashes(spark, data_dir))


def hotspot_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent cells with above-average crash counts into zones."""
    return hotspots.hotspot_zones(read_crashes(spark, data_dir))


def worst_street_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the segment of 500 house numbers with the most crashes on each street."""
    return streets.find_worst_segments(read_crashes(spark, data_dir))


def fill_missing_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing coordinates from other crashes on the same street block."""
    return streets.impute_coordinates(read_crashes(spark, data_dir))


def secondary_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find crashes that occurred near and shortly after another, along with the likely primary crash."""
    return related.find_secondary_crashes(read_crashes(spark, data_dir))


def linked_crash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group crash records that describe the same event, such as duplicate reports or pile-ups."""
    return related.find_linked_groups(read_crashes(spark, data_dir))


def crash_area_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster crashes into 20 compact areas and attach each area's centroid."""
    return areas.cluster_crashes(read_crashes(spark, data_dir))
