"""DataFrame operators: validation, sessionization, session and topic reports, totals."""
