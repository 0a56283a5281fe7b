"""State boundary collections (GeoJSON FeatureCollections) as rows.

Geometry stays a JSON string, so Polygon and MultiPolygon features share one
schema; only ``sigla`` and ``name`` are read from each feature's properties.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEATURE_TYPE = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("properties", T.StructType([
        T.StructField("sigla", T.StringType()),
        T.StructField("name", T.StringType()),
    ])),
    T.StructField("geometry", T.StringType()),
])

COLLECTION_SCHEMA = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("features", T.ArrayType(FEATURE_TYPE)),
])


def read_geojson(spark: SparkSession, paths) -> DataFrame:
    """Read FeatureCollection files (one JSON document per file) with a declared
    schema; the raw geometry object is kept as text."""
    return spark.read.schema(COLLECTION_SCHEMA).option("multiLine", True).json(paths)


def explode_features(collections: DataFrame, id_col: str = "collection_id") -> DataFrame:
    """One row per feature with its 0-based position, abbreviation, name,
    geometry type and geometry text; null properties give null fields."""
    exploded = collections.select(id_col, F.posexplode_outer("features").alias("feature_no", "f"))
    exploded = exploded.filter(F.col("feature_no").isNotNull())
    geom = F.col("f.geometry")
    return exploded.select(
        id_col,
        F.col("feature_no").cast("int").alias("feature_no"),
        F.col("f.properties.sigla").alias("sigla"),
        F.col("f.properties.name").alias("name"),
        F.get_json_object(geom, "$.type").alias("geometry_type"),
        geom.alias("geometry"),
    )
