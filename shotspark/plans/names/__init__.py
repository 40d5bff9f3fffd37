"""Find shooters with an id but no name, recover their names and backfill stored tables."""
