"""Pet registry: intake validation, loading and birth-date search."""
