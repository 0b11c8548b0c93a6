"""Domain-independent DataFrame operators. Each handles data skew, staying parallel when one key has most rows."""
