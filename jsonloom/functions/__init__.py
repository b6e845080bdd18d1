"""Column expressions: strict JSON parsing, enrichment stamps, typed metadata, verdicts."""
