"""Patient record linkage: connected components of a shared-attribute graph.

Two patients are linked when they share a blocking key (the same name and
city, or the same name and registration date). Each patient of a key is
linked to the key's smallest patient, which connects the same patients as
all pairs would, with one link per patient and key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components


def memberships(patients: DataFrame, blocking_keys: list[list[str]]) -> DataFrame:
    """(patient_id, key) rows; a key is a blocking rule's values, NULL parts skipped."""
    frames = []
    for rule, cols in enumerate(blocking_keys):
        present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
        key = F.to_json(F.struct(F.lit(rule).alias("r"), *[F.col(c).cast("string").alias(c) for c in cols]))
        frames.append(patients.where(present).select("patient_id", key.alias("key")))
    return reduce(DataFrame.unionByName, frames).distinct()


def key_links(edges: DataFrame) -> DataFrame:
    """(src, dst) links from every patient of a key to its smallest patient; ``edges`` is (patient_id, key)."""
    first = edges.groupBy("key").agg(F.min("patient_id").alias("dst"))
    return edges.join(first, "key").select(F.col("patient_id").alias("src"), "dst")


def link_patients(clean_patients: DataFrame) -> DataFrame:
    """Clusters of two or more staged patients that probably are one person."""
    named = clean_patients.where(F.col("name").isNotNull())
    edges = memberships(named, [["name", "city"], ["name", "registration_date"]])
    labels = connected_components(key_links(edges)).select(
        F.col("node").alias("patient_id"), F.col("component").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size")).where(
        F.col("cluster_size") >= 2)
    return labels.join(sizes, "label").select(
        "patient_id", F.col("label").alias("cluster_id"), F.col("cluster_size").cast("bigint"))
