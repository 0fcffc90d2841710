"""Text normalisation for comparing names regardless of case, accents and Unicode form."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lit,
    lower,
    nullif,
    octet_length,
    reflect,
    regexp_replace,
    translate,
    trim,
    when,
)

from fluebook.functions.columns import ColumnOrName, as_column

# Spark has no Unicode normalisation function, but it bundles ICU for collation support.
_ICU_NORMALIZER_CLASS = "com.ibm.icu.text.Normalizer"


def lower_and_strip_accents(text: ColumnOrName) -> Column:
    """Decompose the text (NFD), remove combining marks and convert it to lower case."""
    return _folded(as_column(text), lambda lowered: lowered)


def folded(text: ColumnOrName) -> Column:
    """Like :func:`lower_and_strip_accents`, but also map final sigma to sigma so that substrings match consistently."""
    return _folded(as_column(text), lambda lowered: translate(lowered, "ς", "σ"))


def trim_to_null(text: ColumnOrName) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return nullif(trim(text), lit(""))


def collapse_spaces(text: ColumnOrName) -> Column:
    """Trim leading and trailing spaces and collapse consecutive spaces into one."""
    return trim(regexp_replace(text, " {2,}", " "))


def _folded(text: Column, postprocess: Callable[[Column], Column]) -> Column:
    decomposed = reflect(lit(_ICU_NORMALIZER_CLASS), lit("decompose"), text, lit(False))
    normalised = postprocess(lower(regexp_replace(decomposed, r"\p{M}", "")))
    return when(octet_length(text) > length(text), normalised).otherwise(lower(text))
