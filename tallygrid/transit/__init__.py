"""Bus access by census block: load a transit feed, join stops to blocks and measure coverage."""
