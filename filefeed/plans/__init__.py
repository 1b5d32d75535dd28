"""Restartable batch jobs that chain operators and persist receipts and dead letters."""
