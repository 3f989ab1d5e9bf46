"""I/O for recorded tables and job results: file systems, stored tables and the catalog."""
