"""Numeric helpers: NaN as missing, unit conversion, fixed-decimal text."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

MILLIS_PER_HOUR = 3_600_000.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_null(c) -> Column:
    """NaN is treated as a missing value everywhere."""
    return F.nanvl(_col(c).cast("double"), F.lit(None).cast("double"))


def ms_to_hours(c) -> Column:
    return _col(c) / F.lit(MILLIS_PER_HOUR)


def _fixed(decimals: int, missing: str):
    fmt = f"%.{decimals}f"

    @pandas_udf("string")
    def fixed(values: pd.Series) -> pd.Series:
        return values.map(lambda v: missing if v is None or pd.isna(v) else fmt % v)

    return fixed


_FORMATTERS: dict = {}


def fixed_text(c, decimals: int, missing: str = "") -> Column:
    """Decimal text correctly rounded from the stored double.

    Java's formatter rounds the shortest decimal form half up, which differs
    from exact rounding on values such as 2.675; the text is made on the
    executors in Arrow batches with Python's exact rounding instead.
    """
    key = (decimals, missing)
    if key not in _FORMATTERS:
        _FORMATTERS[key] = _fixed(decimals, missing)
    return _FORMATTERS[key](_col(c).cast("double"))


def _joined(double_fields: tuple, decimals: int, sep: str):
    fmt = f"%.{decimals}f"
    doubles = set(double_fields)

    @pandas_udf("string")
    def joined(parts: pd.DataFrame) -> pd.Series:
        out = None
        for name in parts.columns:
            col = parts[name]
            if name in doubles:
                text = col.map(lambda v: "" if v is None or pd.isna(v) else fmt % v)
            else:
                text = col.fillna("").astype(str)
            out = text if out is None else out + sep + text
        return out

    return joined


def joined_text(fields: dict, double_fields, decimals: int = 6, sep: str = ",") -> Column:
    """Fields joined by ``sep`` in one Arrow-batched call; doubles with ``decimals`` exact places.

    ``fields`` maps field names to columns: doubles are passed as numbers,
    everything else as ready text (NULL prints empty).
    """
    key = ("joined", tuple(double_fields), decimals, sep)
    if key not in _FORMATTERS:
        _FORMATTERS[key] = _joined(tuple(double_fields), decimals, sep)
    return _FORMATTERS[key](F.struct(*[c.alias(n) for n, c in fields.items()]))
