"""DataFrame -> DataFrame steps of the report: filters, sums, joins, labels, highlights."""
