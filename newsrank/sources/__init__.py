"""Input readers and storage for tables, exports and intermediate results."""
