"""DataFrame-to-DataFrame operators and the delivery reports."""
