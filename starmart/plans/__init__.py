"""Logical plans of the pipeline: the star build, marts, reads, checks and analytics."""
