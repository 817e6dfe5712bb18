"""Normalisation of street and city names."""

import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    length,
    octet_length,
    regexp_replace,
    translate,
    trim,
    udf,
    when,
)

from lanewise.functions.numeric import as_column


def mask_non_ascii(name: Column | str) -> Column:
    """Replace each non-ASCII code point with `X`."""
    return regexp_replace(name, r"[^\x00-\x7F]", "X")


def fold_name(name: Column | str) -> Column:
    """Normalise a name's Unicode form, case and whitespace, preserving accents."""

    # Spark has no Unicode normalisation, and its lower() may depend on the JVM locale.
    @udf("string", useArrow=True)
    def to_nfc_lowercase(text):
        return None if text is None else unicodedata.normalize("NFC", text).lower()

    # ASCII names need no Unicode normalisation, so pass null to the UDF for them.
    non_ascii_name = when(octet_length(name) > length(name), as_column(name))
    ascii_lowercase = translate(name, string.ascii_uppercase, string.ascii_lowercase)
    normalised = coalesce(to_nfc_lowercase(non_ascii_name), ascii_lowercase)
    return trim(regexp_replace(normalised, r"[ \t]+", " "))
