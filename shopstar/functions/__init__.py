"""Column expressions shared by the operators. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from shopstar.functions.numeric import ratio, percent
from shopstar.functions.text import title_case, trim_spaces, text_length

__all__ = ["ratio", "percent", "title_case", "trim_spaces", "text_length"]
