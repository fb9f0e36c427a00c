"""Analytics on commodity futures ticks."""
