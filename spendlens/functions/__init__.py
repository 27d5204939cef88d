"""Column functions: dimension catalogue, goal-list decoding, null-safe arithmetic and display text."""
