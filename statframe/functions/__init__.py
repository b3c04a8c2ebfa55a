"""Column-level helpers: name cleaning, rule labels, distribution tails."""
