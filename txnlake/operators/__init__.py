"""DataFrame transformations shared by streaming jobs and backfills."""
