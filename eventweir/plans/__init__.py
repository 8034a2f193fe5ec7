"""Query planning utilities: hot key splitting, literal lookups and lineage truncation."""
