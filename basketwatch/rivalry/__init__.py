"""Head-to-head platform comparisons for the same address and product."""
