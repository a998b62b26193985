"""Spark jobs over set-top-box tune events, household profiles and player telemetry."""

__version__ = "0.1.0"
