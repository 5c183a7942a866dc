"""Equipment sales and hire data warehouse: quality checks, cleansing, star schema and reports."""
