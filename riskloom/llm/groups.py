"""Joining rows back to their groups when one group may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A group with more than this share of all rows is frequent.
FREQUENT = 1000


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], copies: str) -> DataFrame:
    """``rows`` with the columns of their group; ``groups`` has a row for each distinct ``keys``.

    ``copies`` is the column of ``groups`` that holds the number of its rows.  Fewer than a thousand
    groups can have more than a thousandth of all rows, and together their keys take less than a
    thousand times what a row's keys take on average.  These groups are broadcast, so their rows stay
    where they are; the other rows are shuffled on the keys.  Both tables are read twice, so they
    should be written ones or plain scans.
    """
    total = groups.agg(F.sum(copies)).first()[0] or 0
    frequent = F.broadcast(groups.where(F.col(copies) > total / FREQUENT))
    rest = groups.where(F.col(copies) <= total / FREQUENT)
    return rows.join(frequent, keys).unionByName(rows.join(frequent, keys, "left_anti").join(rest, keys))
