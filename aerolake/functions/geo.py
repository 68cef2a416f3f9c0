"""Great-circle distance and coordinate checks as JVM-side column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerolake.schema import EARTH_RADIUS_KM


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_from_radians(phi1, lam1, cos_phi1, phi2, lam2, cos_phi2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km from latitudes and longitudes already in radians
    and the cosines of the latitudes. The haversine term is capped at 1 so rounding
    never pushes ``asin`` outside its domain (the cap keeps nulls, unlike least())."""
    a = F.pow(F.sin((_col(phi2) - _col(phi1)) / 2), 2) + _col(cos_phi1) * _col(cos_phi2) * F.pow(
        F.sin((_col(lam2) - _col(lam1)) / 2), 2
    )
    capped = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2 * radius_km) * F.asin(F.sqrt(capped))


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    return haversine_from_radians(p1, F.radians(_col(lon1)), F.cos(p1), p2, F.radians(_col(lon2)), F.cos(p2), radius_km)


def bearing_from_radians(lam1, sin_phi1, cos_phi1, lam2, sin_phi2, cos_phi2) -> Column:
    """Initial course from the first point to the second, in degrees from -180 to 180, from
    longitudes already in radians and the sines and cosines of the latitudes."""
    east = _col(lam2) - _col(lam1)
    return F.degrees(F.atan2(F.sin(east) * _col(cos_phi2), _col(cos_phi1) * _col(sin_phi2) - _col(sin_phi1) * _col(cos_phi2) * F.cos(east)))


def radian_fields(lat, lon) -> list[Column]:
    """phi, lam and cos_phi of a point, for repeated distance evaluations."""
    phi = F.radians(_col(lat))
    return [phi.alias("phi"), F.radians(_col(lon)).alias("lam"), F.cos(phi).alias("cos_phi")]


def in_valid_range(lat="latitude", lon="longitude") -> Column:
    """True for coordinates on the globe: |latitude| <= 90 and |longitude| <= 180."""
    return (F.abs(_col(lat)) <= 90) & (F.abs(_col(lon)) <= 180)
