"""Normalize manually entered text for comparison."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, translate, trim


def null_to_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def trimmed_lower(text: Column) -> Column:
    """Trim spaces and lowercase ASCII letters, leaving non-ASCII characters unchanged."""
    return translate(trim(text), ascii_uppercase, ascii_lowercase)


def trimmed_upper(text: Column) -> Column:
    """Trim spaces and uppercase ASCII letters, leaving non-ASCII characters unchanged."""
    return translate(trim(text), ascii_lowercase, ascii_uppercase)
