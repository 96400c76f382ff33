"""Full and incremental loads: extracts to bronze, bronze to silver, and silver to gold."""
