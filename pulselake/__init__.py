"""Bronze, Silver and Gold tables for wristband telemetry, built with PySpark."""

__version__ = "0.2.0"
