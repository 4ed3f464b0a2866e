"""Sources: envelope topics and subscriptions, the order archive."""
