"""Reports on the feeds themselves: content, quality, timing and volume."""
