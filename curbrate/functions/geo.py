"""Geospatial functions on 3D Cartesian points, with no special cases for poles or antimeridian."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, conv, cos, floor, radians, sin, sqrt, struct

EARTH_RADIUS_M = 6_371_000.0
ANTIPODE_M = math.pi * EARTH_RADIUS_M
AXES = ("x", "y", "z")


def has_valid_coordinates(latitude: Column, longitude: Column) -> Column:
    """Return whether latitude and longitude are in range. Null and NaN are not valid."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def to_cartesian(latitude: Column, longitude: Column) -> Column:
    """Convert coordinates to a struct of `AXES`, in metres from the centre of the Earth."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    return struct(
        (cos(lat_rad) * cos(lon_rad) * EARTH_RADIUS_M).alias("x"),
        (cos(lat_rad) * sin(lon_rad) * EARTH_RADIUS_M).alias("y"),
        (sin(lat_rad) * EARTH_RADIUS_M).alias("z"),
    )


def great_circle_m(a: Column, b: Column) -> Column:
    """Return the great-circle distance in metres, accurate from identical to antipodal points."""
    diff_norm = sqrt(sum((a[axis] - b[axis]) ** 2 for axis in AXES))
    sum_norm = sqrt(sum((a[axis] + b[axis]) ** 2 for axis in AXES))
    return atan2(diff_norm, sum_norm) * (2 * EARTH_RADIUS_M)


def chord_m(distance_m: float) -> float:
    """Convert a great-circle distance to the straight-line chord length, both in metres."""
    return 2 * EARTH_RADIUS_M * math.sin(min(distance_m / EARTH_RADIUS_M, math.pi) / 2)


def z_order(latitude: Column, longitude: Column) -> Column:
    """Return the Morton code (about 4 cm resolution), a sort key that tends to keep locality."""

    def spread_bits(degrees: Column) -> Column:
        # Parsing binary digits as base 4 interleaves them with zero bits.
        return conv(F.bin(floor((degrees + 180) / 360 * 2**30)), 4, 10).cast("bigint")

    return spread_bits(latitude) * 2 + spread_bits(longitude)
