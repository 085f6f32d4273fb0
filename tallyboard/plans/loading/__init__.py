"""Load data into the four stored tables while enforcing their constraints."""
