"""Structured Streaming jobs. All resume from their checkpoints and never drop late records."""
