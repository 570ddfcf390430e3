"""Generic relational operators: latest state, lookups, enrichment, checks."""
