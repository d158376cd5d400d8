"""Choosing a few sets that together cover the most members."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlake.session import written


def cover_greedily(pairs: DataFrame, item: str, member: str, k: int, candidates: int = 100) -> list[tuple[str, int]]:
    """(item, members it adds) for up to k items, chosen one after another: each time the one
    with the most members that no chosen item has, of equal ones the smallest by code point.
    Ends early when no item adds any.

    What an item adds only shrinks as others are chosen. So a count made once bounds all later
    ones, and as long as the best of the leading ``candidates`` beats the bound of all others,
    only the candidates are counted again. Members stay in Spark; at most ``candidates``
    counts are read back at a time. Needs a checkpoint folder."""
    pairs = written(pairs.select(item, member).filter(F.col(item).isNotNull() & F.col(member).isNotNull()).distinct().sort(item), "cover")
    chosen: list[tuple[str, int]] = []
    leading: list[str] | None = None
    others = (0, "")  # the most that any other item can add, and the smallest such item

    def adds(rows: DataFrame) -> DataFrame:
        covered = pairs.filter(F.col(item).isin([i for i, _ in chosen])).select(member).distinct()
        return rows.join(covered, member, "left_anti").groupBy(item).agg(F.count("*").alias("n"))

    while len(chosen) < k:
        if leading is None:
            top = [(r.n, r[item]) for r in adds(pairs).orderBy(F.desc("n"), item).limit(candidates + 1).collect()]
            leading, others = [i for _, i in top[:candidates]], top[candidates] if len(top) > candidates else (0, "")
        else:
            top = [(r.n, r[item]) for r in adds(pairs.filter(F.col(item).isin(leading))).collect()]
        n, best = min(((-n, i) for n, i in top), default=(0, ""))
        if (n, best) > (-others[0], others[1]):  # an item that wasn't counted may add more
            leading = None
        elif n == 0:
            break
        else:
            chosen.append((best, -n))
    return chosen
