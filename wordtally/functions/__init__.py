"""Column expressions shared by the operators: tokenizing, document names, text cleanup."""

from wordtally.functions.text import (
    TOKEN_PATTERN,
    base_name,
    distinct_token_array,
    is_hidden_name,
    token_array,
    valid_text,
)

__all__ = [
    "TOKEN_PATTERN",
    "base_name",
    "distinct_token_array",
    "is_hidden_name",
    "token_array",
    "valid_text",
]
