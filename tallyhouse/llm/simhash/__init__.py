"""Near-duplicate document detection using SimHash fingerprints and vantage-point trees."""
