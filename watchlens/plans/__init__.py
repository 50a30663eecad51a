"""Reports over the history table, and the plans that build it from the input tables."""
