"""Writers: CSV exports and landings, table append, refresh, replace and upsert."""
