"""Wiring of the jobs: the star schema of one data root, warehouse runs and
the named queries."""
