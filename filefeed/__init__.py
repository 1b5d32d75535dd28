"""Spark jobs that ingest, unpack, bundle, deliver and announce feed files, one row per file."""

__version__ = "0.1.0"
