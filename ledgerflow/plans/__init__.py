"""Chained jobs: the daily transform run, replication loads, the month-end close and the retail load."""
