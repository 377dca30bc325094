"""DataFrame-to-DataFrame operators: cleaning, quality, gold tables and reports."""
