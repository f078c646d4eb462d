"""Release sources: stored tables, release files, calendar, manifest and fetch."""
