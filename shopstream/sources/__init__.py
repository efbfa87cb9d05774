"""Readers and writers for the clickstream exports and the warehouse tables."""
