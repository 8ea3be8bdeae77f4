"""Readers and writers for input tables, CSV files, stored layers and scratch space."""
