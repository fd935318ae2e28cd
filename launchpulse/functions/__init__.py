"""Column expressions: dates, titles, keys and labels, all built from Spark built-ins."""
