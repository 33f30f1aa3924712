"""Storage layer: the lake layout, quarantines, commit logs and scratch space."""
