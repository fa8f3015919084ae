"""Per-region window metrics and the impact of late data and retries on them."""
