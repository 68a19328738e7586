"""General-purpose DataFrame operators with no hospital-specific logic."""
