"""Directory and table abstractions on the shared file system, independent of the event model."""
