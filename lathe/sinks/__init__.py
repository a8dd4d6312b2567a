"""Writers: batched callbacks, record sinks, search-index and topic writers."""
