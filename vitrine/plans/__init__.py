"""Composite jobs that chain several operators over one snapshot."""
