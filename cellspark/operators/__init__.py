"""DataFrame operators over cells, regions, records and op logs."""
