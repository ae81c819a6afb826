"""Column expressions: JSON field reading, time parsing and report rendering."""
