"""Column expressions: parsing, funnel indicators, ids, tags, geohash and JSON."""
