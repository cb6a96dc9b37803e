"""Data access layer: source readers, table storage and exports."""
