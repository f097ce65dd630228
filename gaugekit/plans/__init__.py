"""End-to-end jobs: each reads the stored tables under a data directory and
runs the operators for one result."""
