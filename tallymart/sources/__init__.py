"""Readers for extracts and feeds, and storage for warehouse tables."""
