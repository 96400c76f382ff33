"""Domain-independent DataFrame operators for keys, constraints, deduplication and graphs."""
