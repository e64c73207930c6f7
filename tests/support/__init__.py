"""Test row builders and result comparison helpers."""
