"""Sinks for tables, files, ZIP archives and text logs."""
