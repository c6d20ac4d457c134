"""DataFrame-to-DataFrame building blocks: validation, enrichment, reports and skew-safe helpers."""
