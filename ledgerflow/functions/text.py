"""Text normalisation for keys that arrive with cosmetic differences.

Municipality names sometimes come with decomposed accents (Unicode NFD), labels
differ in case or carry stray spaces. Spark SQL has no Unicode normalisation
function, but Spark 4 ships ICU4J (it backs string collations), and its static
``Normalizer.compose(text, false)`` gives the NFC form through the built-in
``reflect`` function: the work stays in the JVM. Where ICU4J is not on the
classpath, a vectorised pandas UDF (one call per Arrow batch) does the same.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_ICU_NORMALIZER = "com.ibm.icu.text.Normalizer"
_icu_checked: dict[int, bool] = {}


@F.pandas_udf(T.StringType())
def _nfc_arrow(s: pd.Series) -> pd.Series:
    return s.str.normalize("NFC")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _icu_compose(c: Column) -> Column:
    composed = F.call_function("reflect", F.lit(_ICU_NORMALIZER), F.lit("compose"), c, F.lit(False))
    return F.when(c.isNotNull(), composed)


def _icu_available() -> bool:
    spark = SparkSession.getActiveSession()
    if spark is None:
        return False
    key = id(spark.sparkContext)
    if key not in _icu_checked:
        try:
            spark.range(1).select(_icu_compose(F.lit("a"))).collect()
            _icu_checked[key] = True
        except Exception:
            _icu_checked[key] = False
    return _icu_checked[key]


def nfc(c: str | Column) -> Column:
    """Unicode NFC form of a text column; NULL stays NULL."""
    c = _col(c)
    return _icu_compose(c) if _icu_available() else _nfc_arrow(c)


def strip_spaces(c: str | Column) -> Column:
    """Remove leading and trailing white space (not only the space character)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def normalized_name(c: str | Column) -> Column:
    """Name compared without surrounding spaces and in composed Unicode form."""
    return nfc(strip_spaces(c))


def normalized_label(c: str | Column) -> Column:
    """Category label compared without surrounding spaces and without case."""
    return F.lower(strip_spaces(c))
