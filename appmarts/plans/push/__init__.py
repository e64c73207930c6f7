"""Push notification attribution and engagement metrics for the board app."""
