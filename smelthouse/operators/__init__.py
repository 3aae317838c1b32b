"""Domain-agnostic DataFrame operators. All of them stay parallel under heavy key skew."""
