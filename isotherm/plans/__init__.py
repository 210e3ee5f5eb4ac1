"""Jobs: each reads the service's tables from a folder and returns the finished DataFrame."""
