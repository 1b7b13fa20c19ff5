"""DataFrame operators: filters, joins, aggregates and table upkeep."""
