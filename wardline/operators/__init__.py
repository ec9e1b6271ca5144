"""DataFrame-to-DataFrame operators: versions, joins, checks, profiles, metrics."""
