"""Sources: the input tables, the broker topics and file-replayed streams."""
