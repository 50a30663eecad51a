"""DataFrame-to-DataFrame stages: enrichment, normalisation, validation, filters, ranking."""
