"""The well-study jobs, composed from sources, functions and operators."""
