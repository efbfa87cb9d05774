"""DataFrame operators of the warehouse, intent and recommendation jobs."""
