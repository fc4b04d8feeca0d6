"""One spelling for each city and five digits for each ZIP code, so that the same place groups and
joins as one."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def city_spelling(cities: pd.Series) -> pd.Series:
    """Upper case, composed accents, single blanks; NULL if nothing is left.

    Spark has no function that composes accents. A batch spells each distinct text once.
    """
    spelled = {c: " ".join(unicodedata.normalize("NFC", c.upper()).split()) or None
               for c in cities.dropna().unique()}
    return pd.Series([spelled.get(c) for c in cities], dtype=object)


def five_digit_zip(zip_code: Column) -> Column:
    """Five digits from up to five, with or without a four-digit extension; other texts only trimmed."""
    text = F.regexp_replace(zip_code, r"(?U)^\s+|\s+\z", "")
    known = text.rlike(r"^[0-9]{1,5}(-[0-9]{4})?\z")
    return F.when(known, F.lpad(F.substring_index(text, "-", 1), 5, "0")).otherwise(text)


def standardise_locations(location: DataFrame) -> DataFrame:
    """``location`` with standard ``damagedCity`` and ``damagedZipCode``; repeated rows stay."""
    return location.withColumns({"damagedCity": city_spelling("damagedCity"),
                                 "damagedZipCode": five_digit_zip(F.col("damagedZipCode"))})


def unrecognised_zips(location: DataFrame) -> DataFrame:
    """Rows of a standardised table whose ZIP code isn't five digits."""
    return location.where(~F.col("damagedZipCode").rlike(r"^[0-9]{5}\z"))
