"""I/O for source tables, slice-partitioned outputs, versioned tables and scratch storage."""
