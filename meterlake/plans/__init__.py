"""Idempotent batch jobs that chain operators to turn input data into stored tables."""
