"""Data sources and sinks: tables, topics, JSON files and scratch folders."""
