"""DataFrame-to-DataFrame operators: models, marts, loads, checks, merges."""
