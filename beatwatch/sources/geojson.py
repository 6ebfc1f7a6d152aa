"""Map layers as newline-delimited GeoJSON, which web maps and GIS tools can render directly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit, struct, to_json
from pyspark.sql.types import StructType

from beatwatch.functions import geo

_TILE_COLUMNS = ("tile_x", "tile_y")


def write_points(df: DataFrame, folder: str, zoom: int) -> None:
    """Write one Point feature per row to a new ``folder``, partitioned by map tile at ``zoom``.

    Non-coordinate columns become properties. Rows that a web map cannot display are dropped.
    Rebalancing writes a small tile to one file and splits a skewed tile across many tasks.
    """
    coord_columns = ["longitude", "latitude"]
    point = struct(
        lit("Point").alias("type"), array(*coord_columns).alias("coordinates")
    )
    feature = struct(
        lit("Feature").alias("type"),
        point.alias("geometry"),
        struct(*df.drop(*coord_columns).columns).alias("properties"),
    )
    features = df.filter(geo.is_on_web_map()).select(
        *geo.map_tile(zoom), to_json(feature)
    )
    features.hint("rebalance", *_TILE_COLUMNS).write.partitionBy(*_TILE_COLUMNS).text(
        folder
    )


def read_points(spark: SparkSession, folder: str) -> DataFrame:
    """Read each ``feature`` as a JSON string, with its tile coordinates."""
    lines = spark.read.text(folder).withColumnRenamed("value", "feature")
    return lines.to(StructType.fromDDL("tile_x int, tile_y int, feature string"))
