"""Column expressions shared by the operators (tokenizer, name rules, sort keys)."""

from quire.functions.text import (
    TOKEN_PATTERN,
    WHITESPACE_CLASS,
    doc_label,
    is_document_name,
    natural_key,
    strip_whitespace,
    tokens,
)

__all__ = [
    "TOKEN_PATTERN",
    "WHITESPACE_CLASS",
    "doc_label",
    "is_document_name",
    "natural_key",
    "strip_whitespace",
    "tokens",
]
