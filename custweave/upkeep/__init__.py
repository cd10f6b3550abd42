"""Jobs that incrementally maintain stored tables and publish extracts of them."""
