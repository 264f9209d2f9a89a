"""Sources: cell tables, loaders by name, message records and text files."""
