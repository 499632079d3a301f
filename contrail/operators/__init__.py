"""DataFrame operators: staging, the star schema, upserts, checks and metrics."""
