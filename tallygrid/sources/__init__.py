"""Reading and writing: table specs, Parquet folders, CSV, the catalog and scratch space."""
