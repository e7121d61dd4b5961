"""Exact substring deduplication using Burrows-Wheeler transforms built column by column."""
