"""DataFrame operators over the snapshot history and the landed tables."""
