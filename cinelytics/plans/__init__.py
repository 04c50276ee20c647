"""Whole jobs: read the service's tables from a folder and run the operators."""
