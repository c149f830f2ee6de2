"""Dashboard operations on the four reports: filtering, search, sorting and headline totals."""
