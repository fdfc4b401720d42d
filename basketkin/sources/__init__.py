"""Reading input tables and writing outputs."""
