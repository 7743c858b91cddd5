"""Feed-agnostic DataFrame transformations."""
