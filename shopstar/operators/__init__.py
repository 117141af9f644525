"""DataFrame-to-DataFrame operators: checks, cleaners, warehouse, reports."""
