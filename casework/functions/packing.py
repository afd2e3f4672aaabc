"""Wide rows of short texts, packed into one text while they are sorted, compared or moved between tasks.

A row with some sixty text columns takes about a kilobyte in memory, most of it for the columns and not for their values.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PACKED = "_texts"
#: Between two values, and in the place of a NULL.
_NEXT, _NULL = "\x1f", "\x1b"
#: In the place of four NULLs in a row: most columns of a wide row are empty.
_NULLS, _FOUR = "\x1c", (_NULL + _NEXT) * 4


def _pack(texts: Sequence[str]) -> Column:
    """All values in one text. Where a value holds one of the marks itself, they stand as JSON after two NULL marks."""
    values, whole = F.array(*texts), F.concat_ws("", *texts)
    marked = F.contains(whole, F.lit(_NEXT)) | F.contains(whole, F.lit(_NULL)) | F.contains(whole, F.lit(_NULLS))
    plain = F.replace(F.array_join(values, _NEXT, _NULL), F.lit(_FOUR), F.lit(_NULLS))
    return F.when(marked, F.concat(F.lit(_NULL * 2), F.to_json(values))).otherwise(plain)


def _unpack(packed: str) -> Column:
    plain = F.transform(F.split(F.replace(packed, F.lit(_NULLS), F.lit(_FOUR)), _NEXT, -1), lambda value: F.nullif(value, F.lit(_NULL)))
    marked = F.startswith(F.col(packed), F.lit(_NULL * 2))
    return F.when(marked, F.from_json(F.substr(packed, F.lit(3)), "array<string>")).otherwise(plain)


def with_packed_texts(df: DataFrame, step: Callable[[DataFrame], DataFrame], apart: Sequence[str] = ()) -> DataFrame:
    """`step` applied to df while its text columns stand in one column, but for those named in `apart`.

    Packed texts are equal exactly if all their values are, NULL being a value of its own. The columns of df come back in their
    order, followed by those that the step adds. All text columns are read, so this is for steps whose result keeps whole rows.
    """
    texts = [c for c, kind in df.dtypes if kind == "string" and c not in apart]
    if len(texts) < 2:
        return step(df)
    others = [c for c in df.columns if c not in texts]
    done = step(df.select(*others, _pack(texts).alias(_PACKED)))
    added = [c for c in done.columns if c not in others and c != _PACKED]
    done = done.withColumn(_PACKED, _unpack(_PACKED))
    place = {c: i for i, c in enumerate(texts)}
    return done.select(*[F.col(_PACKED)[place[c]].alias(c) if c in place else F.col(c) for c in df.columns], *added)
