"""Table-level jobs: read the landed tables from a folder, run operators, return DataFrames."""
