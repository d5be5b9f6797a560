"""I/O for catalog tables, live dimensions with backups, exports and intermediate results."""
