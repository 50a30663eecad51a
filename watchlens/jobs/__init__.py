"""Load jobs: enrichment, first and full loads, incremental loads, backfills, refreshes."""
