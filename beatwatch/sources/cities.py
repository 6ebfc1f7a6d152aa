"""Default city reference data, used when no city centres table is provided."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

# Indian cities with the latitude and longitude of their centres, sorted by name.
BUILT_IN_CENTRES = (
    ("Agra", 27.1767, 78.0081),
    ("Ahmedabad", 23.0225, 72.5714),
    ("Bangalore", 12.9716, 77.5946),
    ("Bengaluru", 12.9716, 77.5946),
    ("Bhopal", 23.2599, 77.4126),
    ("Chennai", 13.0827, 80.2707),
    ("Delhi", 28.7041, 77.1025),
    ("Ghaziabad", 28.6692, 77.4538),
    ("Hyderabad", 17.3850, 78.4867),
    ("Indore", 22.7196, 75.8577),
    ("Jaipur", 26.9124, 75.7873),
    ("Kanpur", 26.4499, 80.3319),
    ("Kolkata", 22.5726, 88.3639),
    ("Lucknow", 26.8467, 80.9462),
    ("Ludhiana", 30.9010, 75.8573),
    ("Meerut", 28.9845, 77.7064),
    ("Mumbai", 19.0760, 72.8777),
    ("Nagpur", 21.1458, 79.0882),
    ("Nashik", 19.9975, 73.7898),
    ("Patna", 25.5941, 85.1376),
    ("Pune", 18.5204, 73.8567),
    ("Surat", 21.1702, 72.8311),
    ("Varanasi", 25.3176, 82.9739),
    ("Visakhapatnam", 17.6868, 83.2185),
)


def built_in_centres(spark: SparkSession) -> DataFrame:
    """Build the default city centres table from literals, so the optimizer knows it is small."""
    rows = [struct(*map(lit, centre)) for centre in BUILT_IN_CENTRES]
    return (
        spark.range(1)
        .select(inline(array(*rows)))
        .toDF("city", "latitude", "longitude")
    )
