"""Statistical cubes: API ingestion, filtering and revision tracking."""
