"""Typed readers and writers for the shop tables and request logs."""
