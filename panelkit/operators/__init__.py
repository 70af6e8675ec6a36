"""DataFrame-to-DataFrame operators: nested data, windows, regression, selection."""
