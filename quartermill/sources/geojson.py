"""Parse GeoJSON files into one row per feature using Spark's built-in JSON parser."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartermill.sources.folders import EMPTY, MISNAMED

# Fields declared as strings are returned as raw JSON. Parsing one level at a time supports mixed
# polygons and multipolygons, and prevents one malformed feature from invalidating its file.
COLLECTION_SCHEMA = "struct<features: array<string>>"
FEATURE_SCHEMA = "struct<properties: string, geometry: string>"
PROPERTIES_SCHEMA = "struct<name: string>"
GEOMETRY_SCHEMA = "struct<type: string, coordinates: string>"
MULTIPOLYGON_SCHEMA = "array<array<array<array<double>>>>"

# Array levels to add to each geometry type's coordinates to match a multipolygon's nesting depth.
_MISSING_NESTING_LEVELS = {
    "MultiPolygon": 0,
    "Polygon": 1,
    "MultiLineString": 1,
    "LineString": 2,
    "MultiPoint": 2,
    "Point": 3,
}

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _extract_features(text: Column) -> Column:
    """Return features as JSON strings; null unless ``text`` is one object with a features array."""
    # The parser ignores content after the first value. To detect that, wrap the text in an array
    # with a random sentinel: the whole file was parsed only if the sentinel is the second item.
    sentinel = uuid.uuid4().hex
    wrapped_json = F.concat(F.lit("["), text, F.lit(f',{{"features":["{sentinel}"]}}]'))
    items = F.from_json(wrapped_json, f"array<{COLLECTION_SCHEMA}>", _STRICT_JSON)[
        "features"
    ]

    def get_features_if_complete(parsed: Column) -> Column:
        is_complete = (F.size(parsed) == 2) & (F.get(parsed, 1) == F.lit([sentinel]))
        return F.when(is_complete, F.get(parsed, 0))

    # Binding the result to a lambda argument parses the JSON once, however often it is referenced.
    return F.transform(F.array(items), get_features_if_complete)[0]


def split_features(files: DataFrame) -> DataFrame:
    """Explode ``boundary_files``-style rows to one row per feature, with ``name`` and ``geometry``.

    A file without features produces one row with a null ``feature_no``. If the file is
    unreadable, ``reason`` explains why.
    """
    has_ids = F.isnotnull("file_id") & F.isnotnull("territory_id")
    reason = (
        F.when(~has_ids, MISNAMED)
        .when(F.col("file_text") == "", EMPTY)
        .when(F.isnull("features"), "not a JSON object with a features array")
    )
    return (
        files.withColumn(
            "features", _extract_features(F.when(has_ids, F.col("file_text")))
        )
        .withColumn("reason", reason)
        .select("*", F.posexplode_outer("features").alias("index", "feature"))
        .withColumn("feature", F.from_json("feature", FEATURE_SCHEMA))
        .select(
            "file_id",
            (F.col("index") + 1).alias("feature_no"),
            "territory_id",
            "file_name",
            "reason",
            F.from_json("feature.properties", PROPERTIES_SCHEMA)["name"].alias("name"),
            F.from_json("feature.geometry", GEOMETRY_SCHEMA)["type"].alias(
                "geometry_type"
            ),
            "feature.geometry",
        )
    )


def filter_features(df: DataFrame) -> DataFrame:
    """Filter the output of `split_features` to feature rows."""
    return df.filter(F.isnotnull("feature_no")).drop("file_name", "reason")


def filter_unreadable_files(df: DataFrame) -> DataFrame:
    """Filter the output of `split_features` to unreadable files."""
    unreadable_files = df.filter(F.isnotnull("reason"))
    return unreadable_files.select("file_id", "territory_id", "file_name", "reason")


def with_extent(features: DataFrame) -> DataFrame:
    """Add each feature's ``point_count`` and bounding box."""
    coordinates = F.from_json("geometry", GEOMETRY_SCHEMA)["coordinates"]
    levels_by_type = F.create_map(
        *(F.lit(item) for pair in _MISSING_NESTING_LEVELS.items() for item in pair)
    )
    missing_levels = F.try_element_at(levels_by_type, "geometry_type")
    nested_json = F.concat(
        F.repeat(F.lit("["), missing_levels),
        coordinates,
        F.repeat(F.lit("]"), missing_levels),
    )
    polygons = F.from_json(nested_json, MULTIPOLYGON_SCHEMA)
    return (
        features.withColumn("points", F.flatten(F.flatten(polygons)))
        .withColumns(
            {
                "lons": F.transform("points", lambda point: F.get(point, 0)),
                "lats": F.transform("points", lambda point: F.get(point, 1)),
            }
        )
        .withColumns(
            {
                "point_count": F.coalesce(F.array_size("lons"), F.lit(0)),
                "min_lon": F.array_min("lons"),
                "max_lon": F.array_max("lons"),
                "min_lat": F.array_min("lats"),
                "max_lat": F.array_max("lats"),
            }
        )
        .drop("points", "lons", "lats")
    )
