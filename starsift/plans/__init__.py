"""Jobs that build, update and inspect the stored layers."""
