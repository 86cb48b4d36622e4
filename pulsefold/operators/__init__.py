"""DataFrame operators: validation, minute aggregation, alignment, documents,
rollups and quality reports."""
