"""Sensor telemetry on PySpark: ingestion, cleaning, metrics, audits, alerts and models."""

__version__ = "0.1.0"
