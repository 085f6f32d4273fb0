"""Price and discount analysis."""
