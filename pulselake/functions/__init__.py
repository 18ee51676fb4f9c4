"""Column expressions that parse dirty text, epoch values and JSON without raising on malformed input."""
