"""Declared schemas, table loading, file scans, bronze storage and raw lines."""
