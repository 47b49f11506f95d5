"""Writers for catalog tables, upserted tables, JSON folders, databases and the run log."""
