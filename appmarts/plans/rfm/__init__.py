"""Daily recency, frequency and monetary (RFM) scores for buyers."""
