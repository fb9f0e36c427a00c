"""Analytics on index option ticks."""
