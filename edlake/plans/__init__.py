"""Whole jobs and the catalog of named queries."""
