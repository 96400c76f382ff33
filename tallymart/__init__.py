"""An order data warehouse for an online marketplace, built as PySpark jobs."""
