"""Declared raw-source columns, readers and table writers."""
