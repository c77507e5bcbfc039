"""Row fingerprints for change capture."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "||"


def as_text(c: Column) -> Column:
    """Spark's standard text form: timestamps as ``yyyy-MM-dd HH:mm:ss[.fraction]``
    with trailing zeros of the fraction dropped."""
    return c.cast("string")


def row_hash(cols: Sequence[str | Column], length_prefixed: bool = False) -> Column:
    """Lower-case hex MD5 of the non-NULL values joined by ``||``.

    Skipping NULLs means a NULL moving between columns can go unseen. With
    ``length_prefixed`` every value (NULL included) is written as its length and
    text, so no two different rows share an input.
    """
    texts = [as_text(F.col(c) if isinstance(c, str) else c) for c in cols]
    if not length_prefixed:
        return F.md5(F.concat_ws(SEPARATOR, *texts))
    parts = [
        F.when(t.isNull(), F.lit("-1:")).otherwise(F.concat(F.length(t).cast("string"), F.lit(":"), t))
        for t in texts
    ]
    return F.md5(F.concat_ws(SEPARATOR, *parts))
