"""Order-level jobs: sequencing, state transitions and replica maintenance."""
