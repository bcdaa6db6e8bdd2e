"""Input tables, analyst-maintained settings and output storage."""
