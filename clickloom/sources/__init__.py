"""Data sources and sinks: input tables, topics, the archive and the stores."""
