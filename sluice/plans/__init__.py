"""Ingestion jobs assembled from sources, operators and sinks."""
