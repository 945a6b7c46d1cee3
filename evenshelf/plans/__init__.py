"""Batch jobs that read inputs, compose operators and save outputs under a given folder."""
