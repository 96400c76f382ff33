"""Extract profiling and the data quality checks that gate the release of gold for reporting."""
