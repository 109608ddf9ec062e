"""Reports on air quality and its sensors."""
