"""Ingest GeoJSON maps and validate their feature names against the official provinces."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermill.model import PROVINCE_KEY
from quartermill.operators.names import reconcile_keys
from quartermill.sources import geojson
from quartermill.sources.folders import read_maps
from quartermill.storage import stage, write_parquet


def _parse_features(parsed_df: DataFrame, output_dir: str) -> DataFrame:
    """Parse the maps once, record unreadable files in ``rejected_maps`` and return the features."""
    parsed_df = stage(parsed_df, "maps")
    write_parquet(
        geojson.filter_unreadable_files(parsed_df).hint("rebalance"),
        f"{output_dir}/rejected_maps",
    )
    return geojson.filter_features(parsed_df)


def scan_boundaries(
    spark: SparkSession, boundary_dir: str, output_dir: str
) -> DataFrame:
    """Write one row per map feature, with its geometry and extent, to ``output_dir/boundaries``."""
    parsed_df = geojson.split_features(read_maps(spark, boundary_dir))
    boundaries = geojson.with_extent(_parse_features(parsed_df, output_dir))
    return write_parquet(boundaries, f"{output_dir}/boundaries")


def check_boundary_names(
    spark: SparkSession, boundary_dir: str, provinces: DataFrame, output_dir: str
) -> DataFrame:
    """Return province names that are missing, duplicated or unexpected in a territory's maps.

    A misnamed province is left blank on the dashboard map but does not affect any metric, so
    mismatches are written to ``output_dir/map_name_mismatches`` instead of raising an error.
    """
    parsed_df = geojson.split_features(read_maps(spark, boundary_dir))
    features = _parse_features(parsed_df.drop("geometry", "geometry_type"), output_dir)
    map_provinces = features.withColumn("province", F.coalesce("name", F.lit("")))
    mismatches = reconcile_keys(map_provinces, provinces, PROVINCE_KEY)
    return write_parquet(mismatches, f"{output_dir}/map_name_mismatches")
