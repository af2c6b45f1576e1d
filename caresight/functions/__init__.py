"""Scalar column expressions shared by the reports."""

from caresight.functions.scalar import (
    ascii_like,
    ascii_lower,
    int_div,
    safe_ratio,
)

__all__ = ["ascii_like", "ascii_lower", "int_div", "safe_ratio"]
