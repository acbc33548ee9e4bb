"""Declared table schemas, typed readers and versioned table writes."""
