"""Analytics over ad-exchange logs on Spark: ingestion, funnel reports, tags and
user profiles, identity resolution, business areas and points of interest."""
