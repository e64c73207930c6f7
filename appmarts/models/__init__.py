"""Predictive and statistical models on top of the marts."""
