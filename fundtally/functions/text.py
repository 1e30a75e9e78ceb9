"""Text normalisation."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import translate, trim


def normalise_text(text: Column | str) -> Column:
    """Trim surrounding spaces and lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(trim(text), ascii_uppercase, ascii_lowercase)
