"""Column expressions used across jobs: key layout, byte codecs and version order."""
