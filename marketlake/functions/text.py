"""Text cleaning and normalization."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    lower,
    lpad,
    nullif,
    octet_length,
    reflect,
    regexp_extract_all,
    regexp_replace,
    trim,
    upper,
    when,
)

from marketlake.functions.numbers import as_column


def null_if_empty(text: Column | str) -> Column:
    return nullif(as_column(text), lit(""))


def is_filled(text: Column | str) -> Column:
    """Check that the string is neither null nor empty. Whitespace counts as non-empty."""
    return coalesce(as_column(text) != "", lit(False))


def normalize_state_code(state: Column | str) -> Column:
    """Trim and uppercase a state code. Return null if the result is empty."""
    return null_if_empty(upper(trim(state)))


def zip_prefix(text: Column | str) -> Column:
    """Zero-pad 1-5 digits to five, since spreadsheets drop leading zeros. Return null for other input."""
    return when(as_column(text).rlike(r"\A[0-9]{1,5}\z"), lpad(text, 5, "0"))


def folded(text: Column | str) -> Column:
    """Strip accents, lowercase and trim the text. Return null if the result is empty."""
    return null_if_empty(
        trim(
            lower(regexp_replace(_normalize_unicode(text, "decompose"), r"\p{Mn}", ""))
        )
    )


def words(text: Column | str, min_length: int = 1) -> Column:
    """Tokenize the full text into lowercase, NFC-normalized words of at least `min_length` letters."""
    return regexp_extract_all(
        lower(_normalize_unicode(text, "compose")), lit(rf"\p{{L}}{{{min_length},}}"), 0
    )


def _normalize_unicode(text: Column | str, form: str) -> Column:
    """Normalize Unicode with Spark's bundled ICU library, since Spark has no built-in function for it."""
    text = as_column(text)
    normalized = reflect(
        lit("com.ibm.icu.text.Normalizer"), lit(form), text, lit(False)
    )
    return when(octet_length(text) > length(text), normalized).otherwise(text)
