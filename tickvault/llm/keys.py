"""Keys that tell rows apart by what they hold, for tables whose ids are missing or repeated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_key(name: str) -> Column:
    """A digest of ``text``, then a colon and the id in column ``name`` if there is one.

    Rows have the same key only if both agree; a null text counts as empty.
    """
    return F.concat_ws(":", F.md5(F.coalesce("text", F.lit("")).cast("binary")), F.col(name).cast("string"))


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, or one like it that no column of ``docs`` has."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    return name


def id_of(key: str, kind: str) -> Column:
    """The id in a row key, as type ``kind``, or null if the row had none."""
    return F.get(F.split(key, ":", 2), 1).cast(kind)
