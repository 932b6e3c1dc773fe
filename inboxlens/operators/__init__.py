"""DataFrame operators: filters, joins, aggregates, counters, reports and table maintenance."""
