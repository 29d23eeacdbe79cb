"""DataFrame operators: typing, joins, folds, window queries and reports."""
