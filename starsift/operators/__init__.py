"""DataFrame transformations from raw review records to the gold marts, and their shared utilities."""
