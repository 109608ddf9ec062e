"""Alerting and validation thresholds shared by the streaming jobs and reports."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Thresholds:
    """Rule thresholds. Alert thresholds are exclusive; validation bounds are inclusive."""

    # Air quality: the first two apply to single readings, the last two to a zone's moving average.
    emergency_aqi: int = 300
    alert_pm25: float = 150.0
    advisory_aqi: float = 150.0
    critical_aqi: float = 200.0

    # Traffic signals.
    critical_wait_sec: int = 75
    override_wait_sec: int = 90
    gridlock_wait_sec: int = 180
    gridlock_cycles: int = 3

    # Buses.
    crawl_speed_kmh: float = 10.0
    bunching_distance_m: int = 200
    bunching_duration_sec: int = 300
    position_fresh_sec: int = 120

    # Validation bounds: the AQI range and the city's bounding box.
    min_aqi: int = 0
    max_aqi: int = 500
    min_lat: float = 18.0
    max_lat: float = 19.0
    min_lon: float = 73.0
    max_lon: float = 74.0

    @property
    def city_centre(self) -> tuple[float, float]:
        """Latitude and longitude of the centre of the bounding box."""
        return (self.min_lat + self.max_lat) / 2, (self.min_lon + self.max_lon) / 2


DEFAULTS = Thresholds()
