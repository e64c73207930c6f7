"""Tests for the appmarts library."""
