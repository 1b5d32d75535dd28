"""Pluggable clients for FTP sites, HTTP endpoints and message brokers."""
