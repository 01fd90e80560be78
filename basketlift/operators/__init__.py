"""Domain-independent distributed operators that tolerate key skew."""
