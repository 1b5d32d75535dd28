"""Byte-level helpers for individual payloads, called by the operators inside Spark tasks."""
