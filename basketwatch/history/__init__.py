"""History table maintenance: validation, migration, merges and derived tables."""
