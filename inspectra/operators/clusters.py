"""Connected clusters of establishments and listings through their links.

Min-label propagation over the bipartite link graph: every node starts with
its own label (a camis; a listing starts from its smallest neighbour), and
each round a camis takes the smallest label among its listings and a listing
the smallest among its establishments.  Rounds are joins and grouped minimums
keyed by node, so a big cluster spreads over many tasks; a pointer jump per
round shortens long chains.  The labels are written to the shared folder
every round, which cuts the lineage; the loop stops when a round changes
nothing (the driver sees only whether anything changed).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inspectra.functions import columns as C
from inspectra.operators.prepare import listing_occurrences
from inspectra.operators.linkage import link_key_pairs
from inspectra.session import materialize


def establishment_links(inspections: DataFrame, responses: DataFrame, fields: list[str]) -> DataFrame:
    """Each camis with the businesses it links to: both names and phones, and the business's ``fields``."""
    ins = inspections.select(
        "camis", C.title_case("dba").alias("name"),
        C.build_address("building", "street").alias("address"), "phone",
    ).where(F.col("address").isNotNull()).distinct()
    lst = listing_occurrences(responses, [*fields, "address1", "listing_name", "display_phone"]).where(
        F.col("address1").isNotNull()
    ).distinct()
    pairs = link_key_pairs(
        ins.select("address", "name", "phone").distinct(),
        lst.select("address1", "listing_name", "display_phone").distinct(),
    )
    a = ins.alias("a")
    p = pairs.alias("p")
    with_camis = a.join(
        p,
        (F.col("a.address") == F.col("p.address")) & F.col("a.name").eqNullSafe(F.col("p.name"))
        & F.col("a.phone").eqNullSafe(F.col("p.phone")),
    ).select("a.camis", "a.name", "a.phone", "p.address", "p.listing_name", "p.display_phone")
    w = with_camis.alias("w")
    l_ = lst.alias("l")
    return w.join(
        l_,
        (F.col("w.address") == F.col("l.address1"))
        & F.col("w.listing_name").eqNullSafe(F.col("l.listing_name"))
        & F.col("w.display_phone").eqNullSafe(F.col("l.display_phone")),
    ).select("w.camis", "w.name", "w.phone", "w.listing_name", "w.display_phone", *[f"l.{f}" for f in fields])


def linked_businesses(inspections: DataFrame, responses: DataFrame, fields: list[str]) -> DataFrame:
    """Distinct (camis, *fields) of every business that some row of the camis links to."""
    return establishment_links(inspections, responses, fields).select("camis", *fields).distinct()


def link_edges(inspections: DataFrame, responses: DataFrame) -> DataFrame:
    """Distinct (camis, id) pairs where some row of the camis links to the business."""
    return linked_businesses(inspections, responses, ["id"]).where(F.col("id").isNotNull())


def best_listings(inspections: DataFrame, responses: DataFrame, listings: DataFrame) -> DataFrame:
    """For each linked camis, the listing that fits best: by phone and name, by phone, by name, then by neither.

    Equal fits go to the most reviewed listing, then to the smallest id.
    ``listings`` has one current record per id.
    """
    digits = C.phone_digits("phone")
    fits = establishment_links(inspections, responses, ["id"]).where(F.col("id").isNotNull()).groupBy("camis", "id").agg(
        F.bool_or((digits != "") & (digits == C.phone_digits("display_phone"))).alias("phone_match"),
        F.bool_or(C.same_name("name", "listing_name")).alias("name_match"))
    reviews = F.coalesce("review_count", F.lit(-1))
    order = F.struct((~F.col("phone_match")).alias("p"), (~F.col("name_match")).alias("n"), (-reviews).alias("r"), "id")
    return fits.join(listings.select("id", "review_count"), "id").groupBy("camis").agg(
        F.min(order).alias("best"), F.count(F.lit(1)).alias("n_candidates")).select(
        "camis", "best.id", (~F.col("best.p")).alias("phone_match"), (~F.col("best.n")).alias("name_match"), "n_candidates")


def unlinked_establishments(inspections: DataFrame, responses: DataFrame) -> DataFrame:
    """Every camis that no business matches, its rows, and how far the match got."""
    listed = listing_occurrences(responses, ["address1"]).where(F.col("address1").isNotNull()).distinct()
    places = inspections.groupBy("camis", C.build_address("building", "street").alias("address")).agg(F.count(F.lit(1)).alias("n"))
    seen = places.join(listed, places["address"] == listed["address1"], "left").groupBy("camis").agg(
        F.count("address").alias("addresses"), F.count("address1").alias("listed"), F.sum("n").alias("n_rows"))
    reason = F.when(F.col("addresses") == 0, "no_address").when(F.col("listed") == 0, "no_listing_at_address").otherwise("no_match")
    return seen.join(linked_businesses(inspections, responses, []), "camis", "left_anti").select(
        "camis", reason.alias("reason"), "n_rows")


def connected_clusters(edges: DataFrame) -> DataFrame:
    """(node_kind, node, cluster, cluster_size) for every node with an edge.

    The cluster is the smallest camis of the connected component.  Each round
    propagates labels across the edges and then jumps every label to its own
    label (labels are camis ids of the same component, so this is safe),
    which shortens long chains quickly.  Rounds repeat until nothing changes;
    there is no round limit, so the result is always exact.
    """
    edges = materialize(edges, "cluster-edges")
    camis_label = edges.select("camis").distinct().withColumn("label", F.col("camis"))
    while True:
        id_label = edges.join(camis_label, "camis").groupBy("id").agg(F.min("label").alias("label"))
        new_camis = edges.join(id_label, "id").groupBy("camis").agg(F.min("label").alias("new_label"))
        spread = camis_label.join(new_camis, "camis").select(
            "camis", F.col("label").alias("old_label"), F.least("label", "new_label").alias("label")
        )
        parent = spread.select(F.col("camis").alias("_parent"), F.col("label").alias("_parent_label"))
        jumped = spread.join(parent, spread["label"] == parent["_parent"], "left").select(
            "camis", "old_label",
            F.least(F.col("label"), F.coalesce(F.col("_parent_label"), F.col("label"))).alias("label"),
        )
        jumped = materialize(jumped.withColumn("_changed", F.col("label") < F.col("old_label")), "cluster-labels")
        changed = jumped.where("_changed").limit(1).count()
        camis_label = jumped.select("camis", "label")
        if changed == 0:
            break
    id_label = edges.join(camis_label, "camis").groupBy("id").agg(F.min("label").alias("label"))
    nodes = camis_label.select(
        F.lit("camis").alias("node_kind"), F.col("camis").cast("string").alias("node"),
        F.col("label").alias("cluster"),
    ).unionByName(
        id_label.select(F.lit("listing").alias("node_kind"), F.col("id").alias("node"),
                        F.col("label").alias("cluster"))
    )
    sizes = nodes.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    return nodes.join(sizes, "cluster").select(
        "node_kind", "node", F.col("cluster").cast("bigint"), F.col("cluster_size").cast("bigint")
    )
