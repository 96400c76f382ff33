"""Statistical and machine learning models for customers, deliveries and demand."""
