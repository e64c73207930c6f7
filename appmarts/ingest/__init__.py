"""Loaders that ingest raw export files into tables and quarantine invalid rows."""
