"""Column-level building blocks: time arithmetic, business time, text, ordering."""
