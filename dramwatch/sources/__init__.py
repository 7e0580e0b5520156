"""Raw log sources: declared schemas, readers, ingest jobs and sinks."""
