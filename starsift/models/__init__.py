"""Models trained on curated reviews."""
