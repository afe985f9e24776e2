"""Operators that prepare and score training text at corpus scale."""
