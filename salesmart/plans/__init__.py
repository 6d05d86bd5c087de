"""Jobs: end-to-end plans that read tables, run operators and publish results."""
