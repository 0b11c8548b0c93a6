"""Data readers and writers. Paths may refer to any file system that Spark can access."""
