"""Spark jobs for city telemetry: bus positions, traffic signals, air sensors and smart meters."""

__version__ = "0.1.0"
