"""Feature scorers: each returns one row per feature with an importance and a rank."""
