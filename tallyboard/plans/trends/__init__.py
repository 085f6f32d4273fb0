"""Sales trends over time."""
