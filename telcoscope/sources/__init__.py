"""Reading, typing and writing the subscriber tables."""
