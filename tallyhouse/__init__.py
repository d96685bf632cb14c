"""PySpark warehouse jobs for trip snapshots and JSON subscription documents."""

__version__ = "0.1.0"
