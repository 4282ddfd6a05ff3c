"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenline.llm.tables import WorkTables


def _to_least(links: DataFrame, tables: WorkTables, name: str) -> DataFrame:
    """Each link (``at``, ``to``) with ``least``, the smallest node next to ``at`` or ``at`` itself.

    The minima are saved first, so the links of a node with very many can be split over tasks.
    """
    least = tables.save(links.groupBy("at").agg(F.min("to").alias("_to")).select("at", F.least("at", "_to").alias("least")), name)
    return links.join(least, "at")


def connected(edges: DataFrame, tables: WorkTables) -> DataFrame:
    """The component of each node of ``edges`` (columns ``a``, ``b``): ``node``, ``root`` (its smallest node).

    Alternates two steps until nothing changes: every node sends its larger neighbours to its smallest
    one, then its smaller neighbours.  Each step keeps the components and at most the number of links,
    and a logarithmic number of steps turns every component into a star around its smallest node.
    """
    def state(name: str, df: DataFrame) -> tuple[DataFrame, tuple]:
        saved = tables.save(df.where("a <> b").distinct(), name)
        return saved, tuple(saved.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    links, mark = state("links-0", edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    step = 0
    while mark[0]:
        step += 1
        both = links.select(F.col("a").alias("at"), F.col("b").alias("to")).union(links.select("b", "a"))
        large = _to_least(both, tables, f"large-{step}").where(F.col("to") > F.col("at")).select(F.col("to").alias("a"), F.col("least").alias("b"))
        large = tables.save(large.where("a <> b").distinct(), f"spread-{step}")
        down = _to_least(large.select(F.col("a").alias("at"), F.col("b").alias("to")), tables, f"small-{step}")
        small = down.select(F.col("to").alias("a"), F.col("least").alias("b")).union(down.select("at", "least"))
        new, now = state(f"links-{step}", small)
        for name in (f"large-{step}", f"spread-{step}", f"small-{step}", f"links-{step - 1}"):
            tables.remove(name)
        links, same, mark = new, now == mark, now
        if same:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())
