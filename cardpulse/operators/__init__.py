"""DataFrame transformations for cleaning, scoring, alerting, reporting and profiling."""
