"""Text forms under which differently typed names are equal."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def nfc(texts: pd.Series) -> pd.Series:
    """Unicode NFC form (Spark SQL has no built-in normaliser); apply it to distinct texts."""
    return texts.map(lambda t: None if t is None else unicodedata.normalize("NFC", t))


def trimmed(text: Column) -> Column:
    """Text without leading and trailing white space of any kind."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def loose(text: Column) -> Column:
    """NFC form in small letters without white space around it."""
    return trimmed(F.lower(nfc(text)))
