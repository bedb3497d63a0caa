"""Reading input tables and writing versioned output tables."""
