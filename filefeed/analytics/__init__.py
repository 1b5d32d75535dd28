"""Operational reports and models for feeds: delays, gaps, backlog and volume."""
