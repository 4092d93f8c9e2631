"""Connected components of a large graph in few rounds.

Alternates two steps until nothing changes (the star contraction of Kiveris
et al., "Connected Components in MapReduce and Beyond", 2014):

* large step: every node links its larger neighbours to the smallest node
  of its neighbourhood;
* small step: every node links its smaller neighbours, and itself, to the
  smallest of them.

The graph ends as one star per component around its smallest node. The
number of rounds grows with the logarithm of the longest chain, and no
round has more links than the one before, apart from one per node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ..sources.scratch import Scratch


def _large_step(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.min("dst").alias("near"))
    return (both.join(least, "src").where(F.col("dst") > F.col("src"))
            .select(F.col("dst").alias("src"), F.least("src", "near").alias("dst")).distinct())


def _small_step(links: DataFrame) -> DataFrame:
    least = links.groupBy("src").agg(F.min("dst").alias("near"))
    joined = links.join(least, "src")
    return (joined.where(F.col("dst") != F.col("near")).select(F.col("dst").alias("src"), F.col("near").alias("dst"))
            .unionByName(least.select("src", F.col("near").alias("dst"))).distinct())


def _save(scratch: Scratch, links: DataFrame, name: str) -> tuple[DataFrame, tuple]:
    """Write links, and take their number and a digest of them on the way."""
    seen = Observation(name)
    saved = scratch.save(links.observe(
        seen, F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("src", "dst")).alias("there"),
        F.bit_xor(F.xxhash64("dst", "src")).alias("back")), name)
    return saved, (seen.get["n"], seen.get["there"], seen.get["back"])


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (src, dst), component being its smallest node.

    Links are undirected; repeated links, links of a node to itself and links
    with a NULL end change nothing. A node that appears only in links to
    itself is not returned. Loops until the links no longer change, however
    long the chains are, and deletes each round's table after the next.
    """
    scratch = Scratch(links.sparkSession, "components")
    links, before = _save(
        scratch, links.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct(), "round-0")
    rounds = 0
    while before[0]:
        rounds += 1
        links, after = _save(scratch, _small_step(_large_step(links)), f"round-{rounds}")
        scratch.drop(f"round-{rounds - 1}")
        if after == before:
            break
        before = after
    roots = links.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()
    return links.select(F.col("src").alias("node"), F.col("dst").alias("component")).unionByName(roots)
