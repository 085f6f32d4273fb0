"""Agent-facing metrics, sales history and the documents rendered from them."""
