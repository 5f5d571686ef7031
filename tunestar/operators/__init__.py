"""DataFrame-to-DataFrame operators: staging, star builders, reports, analytics."""
