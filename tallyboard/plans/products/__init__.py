"""Product performance and market basket analysis."""
