"""DataFrame-to-DataFrame building blocks: columns, joins, aggregates, reports, series, metrics."""
