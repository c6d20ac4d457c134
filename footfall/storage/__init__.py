"""Storage for intermediate results and for state persisted between job runs."""
