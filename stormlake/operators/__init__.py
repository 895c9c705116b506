"""DataFrame-to-DataFrame operators: validation, outcomes, filters, aggregates, audits, spatial joins."""
