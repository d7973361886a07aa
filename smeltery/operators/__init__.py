"""Generic, skew-resistant relational operators with no business logic."""
