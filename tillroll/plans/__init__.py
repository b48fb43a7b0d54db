"""The reports, grouped by family, and the report suite."""
