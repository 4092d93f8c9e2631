"""Typed readers for the extracts and the warehouse's tables, sinks and catalog entries."""
