"""Raw feed schemas and readers, table and model sinks."""
