"""Readers and writers: landing tables, CSV dialects, columnar sinks, listings."""
