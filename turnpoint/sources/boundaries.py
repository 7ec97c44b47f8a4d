"""Parse and serialize ZIP and state boundaries as GeoJSON."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from turnpoint.functions.literals import literal
from turnpoint.functions.parsing import normalize_zip
from turnpoint.operators.documents import parse_payload
from turnpoint.operators.frames import latest_per_key, project

# Reading geometry as STRING preserves its raw JSON regardless of nesting depth.
_FEATURE_COLLECTION_SCHEMA = """STRUCT<features: ARRAY<STRUCT<
    properties: STRUCT<ZCTA5CE20: STRING, STATEFP: STRING, NAME: STRING>, geometry: STRING>>>"""
# A coordinate pair is the only kind of array that starts with a number.
_COORDINATE_START_PATTERN = r"\[\s*-?[0-9]"


def parse_collections(files_df: DataFrame) -> DataFrame:
    """Parse each file's ``features``; null if the file is not a complete feature collection."""
    return project(
        parse_payload(files_df, _FEATURE_COLLECTION_SCHEMA),
        "file_id",
        features="document.features",
    )


def zip_boundaries(collections_df: DataFrame) -> DataFrame:
    """Return one boundary per ZIP, keeping the last from the latest file that contains one."""
    return _latest_boundaries(
        collections_df, "zip", zip=normalize_zip("feature.properties.ZCTA5CE20")
    )


def state_boundaries(collections_df: DataFrame) -> DataFrame:
    """Return one boundary per state, keeping the last from the latest file that contains one."""
    properties = "feature.properties"
    return _latest_boundaries(
        collections_df,
        "state_fips",
        state_fips=f"IF({properties}.ZCTA5CE20 IS NULL, {properties}.STATEFP, NULL)",
        state_name=f"{properties}.NAME",
    )


def as_geojson_features(df: DataFrame, properties: Sequence[str]) -> DataFrame:
    """Serialize each ZIP's ``geometry`` and the given columns as a single-line GeoJSON feature."""
    template = literal('{"type":"Feature","properties":%s,"geometry":%s}')
    properties_expr = f"to_json(struct(zip AS ZCTA5CE20, {', '.join(properties)}))"
    geometry_expr = r"translate(geometry, '\r\n', '  ')"
    return project(
        df, value=f"format_string({template}, {properties_expr}, {geometry_expr})"
    )


def _latest_boundaries(
    collections_df: DataFrame, key: str, **columns: str
) -> DataFrame:
    features_df = collections_df.selectExpr(
        "file_id", "posexplode(features) AS (place, feature)"
    )
    coordinates = "get_json_object(feature.geometry, '$.coordinates')"
    boundaries_df = project(
        features_df,
        **columns,
        file_id="file_id",
        place="place",
        geometry_type="get_json_object(feature.geometry, '$.type')",
        n_points=f"bigint(coalesce(regexp_count({coordinates}, r'{_COORDINATE_START_PATTERN}'), 0))",
        geometry="feature.geometry",
    )
    polygons_df = boundaries_df.filter(
        f"{key} IS NOT NULL AND geometry_type IN ('Polygon', 'MultiPolygon')"
    )
    return latest_per_key(polygons_df, [key], ["file_id", "place"]).drop("place")
