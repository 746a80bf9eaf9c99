"""DataFrame definitions for the shop's tables, reports and analyses. None of them modifies a stored table."""
