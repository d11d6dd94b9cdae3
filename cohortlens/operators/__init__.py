"""DataFrame operators: code sets, cohort, extracts, privacy, and relational helpers."""
