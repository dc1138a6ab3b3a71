"""Data sources and sinks: schemas, feed readers and table storage."""
