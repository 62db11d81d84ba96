"""Data quality checks on deliveries and derived tables: gaps, conflicts, delays and duplicates."""
