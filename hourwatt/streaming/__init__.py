"""Tables maintained by Structured Streaming. Late-arriving rows are never dropped."""
