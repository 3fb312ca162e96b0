"""Models trained on the archive. Spark aggregates the events; only fitted parameters are collected to the driver."""
