"""Product, reviewer and complaint analyses over curated reviews."""
