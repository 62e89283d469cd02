"""DataFrame operators: bucket aggregates, trailing features, scorecards, alerts, monitoring."""
