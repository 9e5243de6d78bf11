"""Missing-value handling and category normalization.

Spark sorts NaN above every number and propagates it through averages, so NaN and infinite values
are converted to null before any statistic is computed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

UNKNOWN = "unknown"


def _is_finite_double(number: str) -> str:
    return f"abs(double({number})) < double('Infinity')"


def is_finite(number: str) -> str:
    """Return true for a finite number and false for null, NaN or infinity."""
    return f"({number} IS NOT NULL AND {_is_finite_double(number)})"


def finite_or_null(number: str) -> str:
    """Cast the number to double, or return null if it is not finite."""
    return f"if({_is_finite_double(number)}, double({number}), NULL)"


def finite_values(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Apply :func:`finite_or_null` to each column, skipping the check for integral types."""
    is_integral = {
        field.name: isinstance(field.dataType, IntegralType) for field in df.schema
    }
    return [
        f"double({name})" if is_integral[name] else finite_or_null(name)
        for name in columns
    ]


def is_blank(text: str) -> str:
    """Return true if the text is null, empty or contains only spaces."""
    return f"({text} IS NULL OR trim({text}) = '')"


def tidy_category(text: str) -> str:
    """Trim and lowercase the text, mapping blank values to ``unknown``."""
    return f"if({is_blank(text)}, '{UNKNOWN}', lower(trim({text})))"
