"""Data sources and sinks: named tables, the inbox, the store and scratch space."""
