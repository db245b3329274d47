"""DataFrame-to-DataFrame operators: contracts, staging, marts, gates, tests, analytics."""
