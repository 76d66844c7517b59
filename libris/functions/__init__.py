"""Column expressions shared by the operators."""

from libris.functions.parsing import strip_ws, plain_decimal, null_tokens
from libris.functions.ranking import rank_value, top_per_group

__all__ = ["strip_ws", "plain_decimal", "null_tokens", "rank_value", "top_per_group"]
