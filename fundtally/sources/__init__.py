"""I/O for stores, the landing directory, CSV reports and shared scratch space."""
