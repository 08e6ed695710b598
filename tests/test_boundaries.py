"""Tests for GeoJSON boundary ingestion. All files, including the malformed ones, are synthetic."""

import json

from quartermill.plans.intake import boundaries
from quartermill.sources.tables import SCHEMAS
from tests.support.bulletins import write_files
from tests.support.tables import make_dataframe, values

RING = [[0, 0], [2.5, -1], [1e1, 3, 500], [0, 0]]
POLYGON = {"type": "Polygon", "coordinates": [RING, RING]}
MULTIPOLYGON = {"coordinates": [[RING], [[[-7, 8]] * 5_000]], "type": "MultiPolygon"}


def collection(*features):
    return json.dumps(
        {"type": "FeatureCollection", "features": list(features)}, indent=2
    )


def named(name, geometry=None):
    return {"properties": {"code": 1, "name": name}, "geometry": geometry}


def test_extracts_feature_number_name_and_bounding_box(spark, tmp_path):
    geojson = collection(
        named('Ó "x"', POLYGON),
        named("b", MULTIPOLYGON),
        named(None),
        {"properties": []},
        None,
    )
    input_dir = write_files(tmp_path / "in", {"1_7.geojson": geojson})
    features_df = boundaries.scan_boundaries(spark, input_dir, f"{tmp_path}/out")
    assert values(features_df.drop("file_id", "territory_id", "geometry")) == [
        (1, 'Ó "x"', "Polygon", 8, 0.0, 10.0, -1.0, 3.0),
        (2, "b", "MultiPolygon", 5_004, -7.0, 10.0, -1.0, 8.0),
        *(
            (feature_no, None, None, 0, None, None, None, None)
            for feature_no in (3, 4, 5)
        ),
    ]
    geometries = [
        geometry and json.loads(geometry)
        for _, geometry in values(features_df, "feature_no", "geometry")
    ]
    assert geometries == [POLYGON, MULTIPOLYGON, None, None, None]


def test_computes_bounding_box_for_points_and_linestrings(spark, tmp_path):
    geometries = [
        {"type": "Point", "coordinates": [4, 5]},
        {"type": "LineString", "coordinates": RING},
    ]
    files = {
        "1_7.geojson": collection(*(named("a", geometry) for geometry in geometries))
    }
    features_df = boundaries.scan_boundaries(
        spark, write_files(tmp_path / "in", files), f"{tmp_path}/o"
    )
    assert values(features_df, "point_count", "max_lon", "min_lat") == [
        (1, 4.0, 5.0),
        (4, 10.0, -1.0),
    ]


def test_aggregates_names_across_files_per_territory(spark, tmp_path):
    files = {
        "1_1.geojson": collection(named("a"), named("b")),
        "1_2.geojson": collection(named("b"), named("C"), named(None)),
        "2_3.geojson": collection(named("a"))[:-2],
        "3_4.geojson": collection(named("a")),
    }
    official_provinces = [
        (1, 1, "a"),
        (1, 2, "b"),
        (1, 3, "c"),
        (2, 1, "a"),
        (3, 1, "a"),
    ]
    mismatches_df = boundaries.check_boundary_names(
        spark,
        write_files(tmp_path / "in", files),
        make_dataframe(spark, SCHEMAS["provinces"], official_provinces),
        f"{tmp_path}/out",
    )
    assert values(mismatches_df) == [
        (1, "", 1, 0, "extra"),
        (1, "C", 1, 0, "extra"),
        (1, "b", 2, 1, "extra"),
        (1, "c", 0, 1, "missing"),
        (2, "a", 0, 1, "missing"),
    ]
