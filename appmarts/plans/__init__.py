"""Batch jobs, one package per subject area."""
