"""Identity resolution for patients registered under different ids across exchanges."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    lower,
    pmod,
    posexplode,
    to_json,
    xxhash64,
)

from carelake.functions.text import trim_to_null
from carelake.session import materialize

# Two records are the same person if all of these match, ignoring case and surrounding spaces.
SIGNATURE_COLUMNS = ("family_name", "given_name", "birth_date", "postal_code")


def _with_group_summary(df: DataFrame, group_col: str, member_col: str) -> DataFrame:
    """Add each group's ``smallest`` member and ``size``. The input must be deduplicated.

    Groups are salted by member to avoid skew: a placeholder name shared by millions of records is
    distributed across all tasks, and the window processes one row per salt.
    """
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn("salt", pmod(xxhash64(member_col), lit(num_salts)))
    group_window = Window.partitionBy(group_col)
    summary = (
        salted.groupBy(group_col, "salt")
        .agg(F.min(member_col).alias("smallest"), count("*").alias("size"))
        .withColumns(
            {
                "smallest": F.min("smallest").over(group_window),
                "size": F.sum("size").over(group_window),
            }
        )
    )
    return salted.join(summary, [group_col, "salt"]).drop("salt")


def _build_edges(df: DataFrame, child_col: str) -> DataFrame:
    """Build distinct edges from ``child_col`` to its ``smallest`` id, excluding self-loops."""
    return (
        df.select(col(child_col).alias("child"), col("smallest").alias("parent"))
        .filter("child != parent")
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = edges.toDF("node", "other").unionByName(edges.toDF("other", "node"))
    larger_neighbours = (
        _with_group_summary(neighbours, "node", "other")
        .filter("other > node")
        .withColumn("smallest", least("smallest", "node"))
    )
    return _build_edges(larger_neighbours, "other")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its parents to its smallest parent."""
    with_min_parent = _with_group_summary(edges, "child", "parent")
    return _build_edges(
        with_min_parent.withColumn("node", explode(array("child", "parent"))), "node"
    )


def _has_converged(edges: DataFrame) -> bool:
    """Check whether the edges form stars: no node has two parents, or both a parent and children."""
    endpoints = edges.select(posexplode(array("child", "parent")).alias("role", "node"))
    return (
        endpoints.groupBy("node")
        .agg(count("*").alias("links"), bool_or(col("role") == 0).alias("is_child"))
        .filter("is_child AND links > 1")
        .isEmpty()
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return one edge from each non-root node to the minimum node of its connected component.

    Input edges must be distinct, with ``child`` > ``parent``. Uses the alternating algorithm of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
    is logarithmic in the length of the longest chain.
    """
    edges = materialize(edges)
    while not _has_converged(edges):
        edges = materialize(_large_star(_small_star(edges)))
    return edges


def build_identity_clusters(raw_patients: DataFrame) -> DataFrame:
    """Map each patient id to the master (smallest) id and size of its cluster of linked records."""
    patients_with_id = raw_patients.filter(col("patient_id").isNotNull())
    signatures = (
        patients_with_id.select(
            "patient_id", *[lower(trim_to_null(c)).alias(c) for c in SIGNATURE_COLUMNS]
        )
        .dropna()
        .select("patient_id", to_json(array(*SIGNATURE_COLUMNS)).alias("signature"))
        .distinct()
    )
    root_edges = find_connected_components(
        _build_edges(
            _with_group_summary(signatures, "signature", "patient_id"), "patient_id"
        )
    )

    members = root_edges.unionByName(
        root_edges.select(col("parent").alias("child"), "parent").distinct()
    )
    clusters = _with_group_summary(members, "parent", "child")
    return (
        patients_with_id.select("patient_id")
        .distinct()
        .join(clusters, col("patient_id") == col("child"), "left")
        .select(
            "patient_id",
            coalesce("parent", "patient_id").alias("master_patient_id"),
            coalesce("size", lit(1)).alias("cluster_size"),
        )
    )
