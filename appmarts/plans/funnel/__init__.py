"""Purchase funnel analysis for new devices in the shop app."""
