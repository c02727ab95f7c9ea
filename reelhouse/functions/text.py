"""Text functions: multi-valued fields, tag normalisation and rounding."""

from __future__ import annotations

import re
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Delimiter between genre names in the catalogue's genres field.
GENRE_DELIMITER = "|"


def split_values(c: Column | str, delimiter: str = GENRE_DELIMITER) -> Column:
    """Split text at every delimiter, keeping empty and repeated tokens exactly.

    The delimiter is matched literally. NULL text gives a NULL array, so exploding it
    gives no rows.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.split(c, re.escape(delimiter), -1)


def round_half_up(c: Column | str, scale: int = 2) -> Column:
    """Round to ``scale`` decimals with halves away from zero (Spark's ``round``)."""
    return F.round(F.col(c) if isinstance(c, str) else c, scale)


def normalize_tag_text(text: str | None) -> str | None:
    """NFC form, white-space runs collapsed to one space, trimmed and lower-cased.

    Returns None for NULL input or when nothing is left.
    """
    if text is None:
        return None
    out = " ".join(unicodedata.normalize("NFC", text).split()).lower()
    return out or None


@F.pandas_udf(StringType())
def normalize_tag(tags: pd.Series) -> pd.Series:
    """Vectorised :func:`normalize_tag_text`; Spark has no built-in NFC normaliser."""
    return tags.map(normalize_tag_text, na_action="ignore").astype(object)


# Ship this module's functions to Python workers by value, so executors need not have
# the package installed to run the tag normaliser.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
