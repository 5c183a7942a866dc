"""Domain-independent DataFrame operators for audits, joins, geometry and graphs."""
