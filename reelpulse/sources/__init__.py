"""Data sources: feeds, rating files, the catalog file and stored tables."""
