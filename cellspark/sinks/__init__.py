"""Sinks: per-family exports, bulk loads and a folder-per-table cell store."""
