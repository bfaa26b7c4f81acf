"""Readers of raw logs, the app catalogue and geocoder responses, and the sinks."""
