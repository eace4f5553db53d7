"""Validate and parse coordinate strings, and compute distances on a spherical Earth."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    concat,
    cos,
    length,
    lit,
    radians,
    replace,
    rpad,
    rtrim,
    sin,
    split_part,
    sqrt,
    substring_index,
    when,
)

EARTH_RADIUS_KM = 6371.0

# Validate ranges on the raw string, because a cast could round 90.00000000000000001 into range.
_DECIMAL = r"^-?[0-9]+(?:\.[0-9]+)?\z"
_LATITUDE = r"^-?0*(?:[1-8]?[0-9](?:\.[0-9]+)?|90(?:\.0+)?)\z"
_LONGITUDE = r"^-?0*(?:(?:1[0-7]|[1-9])?[0-9](?:\.[0-9]+)?|180(?:\.0+)?)\z"


def _in_range(latitude: Column, longitude: Column) -> Column:
    return latitude.rlike(_LATITUDE) & longitude.rlike(_LONGITUDE)


def _is_nonzero_position(latitude: Column, longitude: Column) -> Column:
    return latitude.rlike("[1-9]") | longitude.rlike("[1-9]")


def has_valid_coordinates(latitude: Column, longitude: Column) -> Column:
    """Check that both strings are plain decimals within range and are not the (0, 0) placeholder."""
    return _in_range(latitude, longitude) & _is_nonzero_position(latitude, longitude)


def coordinate_status(latitude: Column, longitude: Column) -> Column:
    """Return 'ok' or the first failure reason: 'missing', 'malformed', 'out_of_range' or 'zero'."""
    return (
        when(
            latitude.isNull()
            | longitude.isNull()
            | (latitude == "")
            | (longitude == ""),
            "missing",
        )
        .when(
            _in_range(latitude, longitude),
            when(_is_nonzero_position(latitude, longitude), "ok").otherwise("zero"),
        )
        .when(latitude.rlike(_DECIMAL) & longitude.rlike(_DECIMAL), "out_of_range")
        .otherwise("malformed")
    )


def parse_degrees_lenient(text: Column | str) -> Column:
    """Parse a plain decimal with a point or comma separator, without a range check. Return null if malformed."""
    normalized = replace(text, lit(","), lit("."))
    return when(normalized.rlike(_DECIMAL), normalized.try_cast("double"))


def grid_index(degrees: Column, decimals: int) -> Column:
    """Compute `floor(degrees * 10 ** decimals)` exactly from a plain decimal string of any precision."""
    fraction = split_part(degrees, lit("."), lit(2))
    truncated = concat(
        substring_index(degrees, ".", 1), rpad(fraction, decimals, "0")
    ).try_cast("int")
    has_remainder = length(rtrim(fraction, lit("0"))) > decimals
    return truncated - (degrees.startswith("-") & has_remainder).cast("int")


def unit_vector(lat: Column | str, lon: Column | str) -> dict[str, Column]:
    """Convert coordinates to an `x`, `y`, `z` unit vector, avoiding edge cases at the poles and antimeridian."""
    lat, lon = radians(lat), radians(lon)
    return {"x": cos(lat) * cos(lon), "y": cos(lat) * sin(lon), "z": sin(lat)}


def chord_to_km(chord: Column) -> Column:
    """Convert the chord length between two unit vectors to a great-circle distance in km."""
    return 2 * EARTH_RADIUS_KM * asin(when(chord > 2, 1.0).otherwise(chord / 2))


def great_circle_km(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the haversine distance in km between two points given in degrees."""
    sin_half_dlat = sin(radians(lat_b - lat_a) / 2)
    sin_half_dlon = sin(radians(lon_b - lon_a) / 2)
    cos_lat_product = cos(radians(lat_a)) * cos(radians(lat_b))
    return chord_to_km(
        2
        * sqrt(
            sin_half_dlat * sin_half_dlat
            + cos_lat_product * sin_half_dlon * sin_half_dlon
        )
    )
