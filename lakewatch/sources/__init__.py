"""Table schemas, readers and the tables the jobs write."""
