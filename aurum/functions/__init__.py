"""Column-level helpers: lenient text parsing, price conversion and exact rounding."""
