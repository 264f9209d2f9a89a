"""Layout planning: split plans, cut keys, histogram chunks and size-balanced packing."""
