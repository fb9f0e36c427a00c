"""Models fitted to the futures and option datasets."""
