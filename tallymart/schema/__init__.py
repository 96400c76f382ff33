"""Schema definitions for all tables: columns, keys, constraints and relationships."""
