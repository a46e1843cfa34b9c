"""Operators of the model: joins, ordering, dimensions, the star, audits, risk and merges."""
