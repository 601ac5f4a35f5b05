"""Source schemas, readers and writers."""
