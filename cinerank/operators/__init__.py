"""DataFrame-to-DataFrame operators: aggregates, joins, model fitting, scoring, top-k."""
