"""Column-expression helpers. Everything here returns a ``Column``."""
