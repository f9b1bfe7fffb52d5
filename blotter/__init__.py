"""Batch and streaming analytics on timestamped, geolocated incident records."""

__version__ = "0.1.0"
