"""I/O for input directories, stored tables, documents, databases and HTTP."""
