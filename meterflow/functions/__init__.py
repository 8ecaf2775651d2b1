"""Column expressions: the message grammar, time flooring and exact sums."""
