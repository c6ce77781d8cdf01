"""Storage for results: text outputs, atomically replaced tables and working directories."""
