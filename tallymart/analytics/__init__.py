"""Reports and dashboard measures over the dimensional model."""
