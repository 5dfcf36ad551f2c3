"""Parse station catalogs, the GeoJSON documents that list a network's stations for one run."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.skew import spread

REQUEST_KEY = ("network", "run_month", "station")

# Feed query string for one station and month: all fields, in UTC, comma-separated, with coordinates.
QUERY_FORMAT = (
    "data=all&tz=Etc/UTC&format=comma&latlon=yes"
    "&year1=%04d&month1=%02d&day1=01&year2=%04d&month2=%02d&day2=01&&station=%s"
)

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_catalog_features(body: Column) -> Column:
    """Return the ``features`` array if the entire body is valid JSON, otherwise null.

    Spark's parser ignores trailing content and returns partial results for malformed JSON. To detect both, wrap the
    body in an array with a sentinel that parses as the second element only after one complete, valid document. The
    sentinel is the body's own hash, so it cannot be spoofed. Features stay strings to isolate malformed ones.
    """
    checksum = F.md5(body)
    wrapped_json = F.concat(
        F.lit("["), body, F.lit(',{"seal":"'), checksum, F.lit('"}]')
    )
    parsed = F.from_json(
        wrapped_json,
        "array<struct<features: array<string>, seal: string>>",
        STRICT_JSON_OPTIONS,
    )
    # Transform a single-element array so that both lookups share one parse.
    return F.transform(
        F.array(parsed),
        lambda items: F.when(
            F.get(items, 1).seal == checksum, F.get(items, 0).features
        ),
    )[0]


def parse_catalog_snapshots(catalogs: DataFrame) -> DataFrame:
    """Parse each HTTP 200 catalog into ``network``, ``run_month`` and ``features`` (null if malformed)."""
    successful_responses = spread(catalogs.filter(F.col("status") == 200))
    return successful_responses.select(
        "network", "run_month", parse_catalog_features(F.col("body")).alias("features")
    )


def explode_snapshot_stations(snapshots: DataFrame) -> DataFrame:
    """Return one row per feature with a non-empty string id, including ``position``, ``name``, ``lon`` and ``lat``."""
    passthrough_columns = [name for name in snapshots.columns if name != "features"]
    features = snapshots.select(
        *passthrough_columns,
        F.posexplode_outer("features").alias("position", "feature"),
    )
    # Parse only the required fields. Variants preserve the JSON type, so numeric ids can be rejected.
    features = features.withColumns(
        {
            "properties": F.from_json(
                "feature", "properties struct<sid: variant, sname: variant>"
            ).properties,
            "coordinates": F.from_json(
                "feature", "geometry struct<coordinates: variant>"
            ).geometry.coordinates,
        }
    )
    sid = F.col("properties.sid")
    return features.select(
        *passthrough_columns,
        "position",
        F.when(F.schema_of_variant(sid) == "STRING", sid.cast("string")).alias(
            "station"
        ),
        F.try_variant_get("properties.sname", "$", "string").alias("name"),
        F.try_variant_get("coordinates", "$[0]", "double").alias("lon"),
        F.try_variant_get("coordinates", "$[1]", "double").alias("lat"),
    ).filter(F.col("station") != "")


def get_listed_stations(catalogs: DataFrame) -> DataFrame:
    """Return every station entry in the catalogs, silently skipping unreadable catalogs."""
    stations = explode_snapshot_stations(parse_catalog_snapshots(catalogs))
    return stations.select("network", "run_month", "position", "station")


def plan_requests(catalogs: DataFrame) -> DataFrame:
    """Build one feed request per listed station and month, from the first of that month to the first of the next."""
    start = F.trunc("run_month", "month")
    end = F.add_months(start, 1)
    query = F.format_string(
        QUERY_FORMAT,
        F.year(start),
        F.month(start),
        F.year(end),
        F.month(end),
        "station",
    )
    requests = get_listed_stations(catalogs).select(*REQUEST_KEY).distinct()
    return requests.withColumns({"start_date": start, "end_date": end, "query": query})
