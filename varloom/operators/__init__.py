"""DataFrame-in, DataFrame-out steps of the load, maintenance and track jobs."""
