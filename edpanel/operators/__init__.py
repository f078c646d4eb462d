"""Relational building blocks: validation, first-seen selection, cohorts, top-k and series."""
