"""End-to-end batch jobs assembled from sources, operators and sinks."""
