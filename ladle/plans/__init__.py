"""Whole jobs: read a dataset folder, run operators, return a result."""
