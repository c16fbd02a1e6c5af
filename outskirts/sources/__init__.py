"""I/O utilities for reading inputs and writing results and intermediate tables."""
