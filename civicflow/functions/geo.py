"""Geospatial distances and grid cells."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    bround,
    coalesce,
    col,
    concat,
    cos,
    lit,
    nanvl,
    radians,
    regexp_replace,
    rint,
    sin,
    sqrt,
    when,
)

from civicflow.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_M = 6_371_000.0


def haversine_m(
    lat_a: ColumnOrName, lon_a: ColumnOrName, lat_b: ColumnOrName, lon_b: ColumnOrName
) -> Column:
    """Return the great-circle distance in metres, or null if any coordinate is null."""
    lat_a, lon_a, lat_b, lon_b = map(as_column, (lat_a, lon_a, lat_b, lon_b))
    cos_product = cos(radians(lat_a)) * cos(radians(lat_b))
    half_chord = sqrt(
        F.abs(_haversine(lat_b - lat_a) + cos_product * _haversine(lon_b - lon_a))
    )
    return 2 * EARTH_RADIUS_M * nanvl(asin(half_chord), lit(math.pi / 2))


def _haversine(degrees: Column) -> Column:
    return sin(radians(degrees) / 2) ** 2


def project_to_tangent_plane(centre: tuple[float, float]) -> dict[str, Column]:
    """Project ``lat`` and ``lon`` to ``east`` and ``north`` metres on the tangent plane at ``centre``.

    Distortion is minimal at city scale and distances are never overestimated anywhere on earth,
    so a neighbour search on the plane has no false negatives, even with invalid coordinates.
    """
    centre_lat = math.radians(centre[0])
    lat = radians("lat")
    delta_lon = radians(col("lon") - centre[1])
    north = sin(lat) * math.cos(centre_lat) - cos(lat) * cos(delta_lon) * math.sin(
        centre_lat
    )
    return {
        "east": EARTH_RADIUS_M * cos(lat) * sin(delta_lon),
        "north": EARTH_RADIUS_M * north,
    }


def round_degrees(degrees: ColumnOrName, decimals: int = 2) -> Column:
    """Round a coordinate's decimal value using half-even rounding.

    ``bround`` converts via a string, so it is only used for the few values near a tie or too
    large for the fast path.
    """
    scaled = as_column(degrees) * 10**decimals
    is_unambiguous = (F.abs(scaled - rint(scaled)) < 0.499) & (F.abs(scaled) < 1e9)
    # Adding zero normalizes -0.0 to 0.0.
    rounded = rint(scaled) / 10**decimals + 0.0
    return when(is_unambiguous, rounded).otherwise(bround(degrees, decimals))


def grid_cell(decimals: int = 2) -> dict[str, Column]:
    """Return ``cell_lat`` and ``cell_lon``: valid coordinates as integers scaled by ``10**decimals``."""
    return {
        f"cell_{axis}": rint(round_degrees(axis, decimals) * 10**decimals).try_cast(
            "int"
        )
        for axis in ("lat", "lon")
    }


def cell_name(lat: ColumnOrName, lon: ColumnOrName) -> Column:
    """The name by which signal controllers know a map cell, such as ``ZONE-18.5-73.46``."""
    return concat(lit("ZONE-"), _format_degrees(lat), lit("-"), _format_degrees(lon))


def _format_degrees(degrees: ColumnOrName) -> Column:
    """Format with up to two decimals (half-even), with no exponent if the value fits a decimal."""
    rounded = round_degrees(degrees)
    fixed_point = regexp_replace(
        rounded.try_cast("decimal(38,2)").cast("string"), "0$", ""
    )
    return coalesce(fixed_point, rounded.cast("string"))
