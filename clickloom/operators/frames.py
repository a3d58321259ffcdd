"""Frame helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_once(df: DataFrame, values: Column, keep=("*",)) -> DataFrame:
    """``keep`` plus the fields of the struct ``values``, each computed once per row.

    Spark pushes a filter below the projection that defines the columns it reads
    and rewrites every reference into its own copy of the defining expression, so
    an expensive value (a JSON parse, a lower-cased long agent string) filtered on
    several times would be recomputed for each reference.  A one-element generator
    is a boundary such filters do not cross; filters on the other columns still
    reach the scan.
    """
    return df.select(*keep, F.inline(F.array(values)))
