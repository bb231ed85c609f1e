"""Reading and writing tables on any Hadoop file system."""
