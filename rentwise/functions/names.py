"""Names of pickup places, whose spellings differ in case, outer spaces and Unicode form."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def place_spelling(name: str = "pickup_location_name") -> Column:
    """A place name in lower case without outer spaces; ``composed`` then makes its Unicode form the same."""
    return F.trim(F.lower(name))


def composed(names: str | Column) -> Column:
    """Text in Unicode form NFC. It leaves the JVM, so give it grouped rows, of which there are few."""

    def compose(values: pd.Series) -> pd.Series:
        return values.str.normalize("NFC")

    return F.pandas_udf(compose, "string")(names)
