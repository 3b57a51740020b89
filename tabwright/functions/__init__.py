"""Column expressions: text tokens, missing values, bins and probability distributions."""
