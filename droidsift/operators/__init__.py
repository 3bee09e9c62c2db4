"""DataFrame-to-DataFrame operators: filters, line relations, rules, joins, roll-ups."""
