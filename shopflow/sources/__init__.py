"""Raw table schemas, readers and sinks."""
