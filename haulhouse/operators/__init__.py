"""Domain-agnostic DataFrame operators: quality rules, mappings, audits, merges and graph algorithms."""
