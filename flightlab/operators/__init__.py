"""DataFrame-to-DataFrame operators: cleaning, sampling, aggregates, profiles, statistics."""
