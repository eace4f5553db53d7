"""Detect mistyped coordinates and suggest corrections."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from lauter.functions.geo import great_circle_km, parse_degrees_lenient
from lauter.functions.rows import pushdown_barrier
from lauter.insights.maps import OUTLIER_DISTANCE_KM, compute_city_centres
from lauter.operators.cleaning import clean
from lauter.operators.joins import Lookup
from lauter.sources.tables import read_table
from lauter.spec import PLACE_COLUMNS

# With fewer nearby listings than this, the city centre itself may be wrong.
MIN_REFERENCE_LISTINGS = 3


def _first_plausible_correction(lat: Column, lon: Column) -> Column:
    """Return the first candidate position near the city centre and the `mistake` it corrects (null if unchanged)."""
    candidates = {
        None: (lat, lon),
        "swapped": (lon, lat),
        "latitude_sign": (-lat, lon),
        "longitude_sign": (lat, -lon),
    }

    def when_plausible(
        error_type: str | None, new_lat: Column, new_lon: Column
    ) -> Column:
        is_near_centre = (
            great_circle_km(new_lat, new_lon, col("centre_lat"), col("centre_lon"))
            <= OUTLIER_DISTANCE_KM
        )
        candidate = struct(
            lit(error_type).cast("string").alias("mistake"),
            new_lat.alias("lat"),
            new_lon.alias("lon"),
        )
        return when(
            new_lat.between(-90, 90) & new_lon.between(-180, 180) & is_near_centre,
            candidate,
        )

    return coalesce(
        *(
            when_plausible(error_type, *position)
            for error_type, position in candidates.items()
        )
    )


def suggest_coordinate_corrections(records: DataFrame) -> DataFrame:
    """Suggest corrections for coordinates that are invalid or far from their city because of one common typo.

    Each row has the error type in `mistake` ('swapped', 'latitude_sign', 'longitude_sign' or otherwise
    'decimal_comma') and the corrected position in `lat` and `lon`.
    """
    cities = compute_city_centres(records).where(
        f"n_located - n_far >= {MIN_REFERENCE_LISTINGS}"
    )
    centres = Lookup.store(cities.select(*PLACE_COLUMNS, "centre_lat", "centre_lon"))
    listings = centres.join_to(
        clean(records.select("id", *PLACE_COLUMNS, "latitude", "longitude")),
        PLACE_COLUMNS,
    )
    parsed = listings.withColumns(
        {
            "lat": parse_degrees_lenient("latitude"),
            "lon": parse_degrees_lenient("longitude"),
        }
    )
    with_candidate = parsed.withColumn(
        "reading", pushdown_barrier(_first_plausible_correction(col("lat"), col("lon")))
    )
    error_type_expr = "coalesce(reading.mistake, if(contains(latitude || longitude, ','), 'decimal_comma', null)) AS mistake"
    corrections = with_candidate.selectExpr(
        "id", "latitude", "longitude", error_type_expr, "reading.lat", "reading.lon"
    )
    return corrections.where("mistake IS NOT NULL AND lat IS NOT NULL")


def coordinate_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct swapped coordinates, wrong signs and decimal commas, validating against the city centre.

    Returns one row per repairable record.
    """
    return suggest_coordinate_corrections(
        read_table(spark, data_dir, "brewery_records")
    )
