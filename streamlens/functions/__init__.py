"""Column expressions (tokenising, parsing, rendering) and Arrow-batched wrappers
for caller-supplied Python functions."""
