"""Detect link farms: groups of booster pages that exist to inflate the rank of one target page.

The structure follows Gyöngyi and Garcia-Molina, "Link Spam Alliances" (2005). Boosters link to
the target, the target links back to keep rank within the farm, boosters have few external
in-links, and the targets of allied farms link to each other.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count, count_if, struct, when

from linkrank.functions.columns import fill_null
from linkrank.graph import Graph
from linkrank.operators.components import weak_components
from linkrank.operators.local_structure import marked_mutual
from linkrank.operators.skew import join_both_endpoints, salted_join
from linkrank.scratch import stage

# A group is closed if it meets both thresholds: the fraction of boosters its target links back to,
# and the fraction of links to boosters that are internal. Small legitimate sites can be closed too.
MIN_RETURNED_SHARE = 0.4
MIN_INSULARITY = 0.75


def detect_link_farms(
    graph: Graph,
    hosts: DataFrame,
    labels: DataFrame,
    min_boosters: int = 5,
    min_evidence: int = 2,
) -> DataFrame:
    """Detect link farms and return one row per farm member.

    Candidates are found from links and ``hosts`` alone. A candidate gets one point of evidence for
    being closed, one for having a reciprocal link with another closed candidate, and one per member
    marked as spam in ``labels`` (``id, is_spam``). It loses one per member marked as good.

    Columns:
        id, role: The member's id and its role, ``target`` or ``booster``.
        target: The farm's target.
        alliance: The smallest target id among farms connected by reciprocal links between targets.
        n_boosters: The size of the farm, excluding its target.
        returned_share: The fraction of boosters that the target links back to.
        insularity: The fraction of links to boosters that come from within the farm.
        n_spam, n_good: The number of members labelled spam and good.
        evidence: The farm's evidence score.
    """
    links = stage(marked_mutual(graph))
    members = stage(_candidate_members(links, hosts, min_boosters))
    candidates = stage(
        _compute_candidate_features(links, members, labels).where(
            col("n_boosters") >= min_boosters
        )
    )

    has_high_reciprocity = col("returned_share") >= MIN_RETURNED_SHARE
    is_closed = has_high_reciprocity & (col("insularity") >= MIN_INSULARITY)
    closed_flags = candidates.select(
        col("target").alias("id"), is_closed.alias("closed")
    )
    reciprocal_links = stage(join_both_endpoints(links.where("mutual"), closed_flags))
    allied_flags = (
        reciprocal_links.groupBy("src")
        .agg(bool_or("dst_closed"))
        .toDF("target", "allied")
    )
    structural_score = is_closed.cast("int") + fill_null("allied", False).cast("int")
    farms = stage(
        candidates.join(allied_flags, "target", "left")
        .select(
            *candidates.columns,
            (structural_score + col("n_spam") - col("n_good")).alias("evidence")
        )
        .where(col("evidence") >= min_evidence)
    )

    targets = farms.select(col("target").alias("id"))
    alliance_graph = Graph(
        targets, stage(join_both_endpoints(reciprocal_links, targets, "left_semi"))
    )
    alliances = (
        weak_components(alliance_graph)
        .select("id", "component")
        .toDF("target", "alliance")
    )
    role = when(col("id") == col("target"), "target").otherwise("booster")
    farm_members = salted_join(members, alliances.join(farms, "target"), "target")
    return farm_members.select(
        "id", role.alias("role"), "target", "alliance", *farms.columns[1:]
    )


def _candidate_members(
    links: DataFrame, hosts: DataFrame, min_boosters: int
) -> DataFrame:
    """Assign each page to at most one candidate target, returning ``id, target, returned``.

    A link suggests common ownership if it is intra-host or, more weakly, reciprocal. A page is
    assigned to the target that receives the most such links, so camouflage links to popular pages
    are ignored. Each target is assigned to itself.
    """
    is_same_host = fill_null(col("src_host") == col("dst_host"), False)
    supporting_links = stage(
        join_both_endpoints(links, hosts, "left")
        .where(is_same_host | col("mutual"))
        .select("src", "dst", "mutual", is_same_host)
        .toDF("id", "target", "returned", "same_host")
    )
    support_counts = (
        supporting_links.groupBy("target").count().where(col("count") >= min_boosters)
    )
    assignments = stage(
        salted_join(supporting_links, support_counts, "target")
        .groupBy("id")
        .agg(F.max(struct("same_host", "count", "target", "returned")).alias("best"))
        .select("id", "best.target", "best.returned")
    )

    targets = assignments.groupBy("target").count().where(col("count") >= min_boosters)
    targets = targets.select(col("target").alias("id"), "target")
    boosters = salted_join(assignments, targets.select("target"), "target", "left_semi")
    return boosters.join(targets, "id", "left_anti").unionByName(
        targets, allowMissingColumns=True
    )


def _compute_candidate_features(
    links: DataFrame, members: DataFrame, labels: DataFrame
) -> DataFrame:
    member_stats = (
        members.join(labels, "id", "left")
        .groupBy("target")
        .agg(
            count("returned").alias("n_boosters"),
            avg(col("returned").cast("int")).alias("returned_share"),
            count_if("is_spam").alias("n_spam"),
            count_if(~col("is_spam")).alias("n_good"),
        )
    )
    is_internal = col("src_target").eqNullSafe(col("dst_target")).cast("int")
    insularity = (
        join_both_endpoints(links, members.select("id", "target"), "left")
        .where(col("dst") != col("dst_target"))
        .groupBy(col("dst_target").alias("target"))
        .agg(avg(is_internal).alias("insularity"))
    )
    return member_stats.join(insularity, "target", "left").select(
        "target",
        "n_boosters",
        "returned_share",
        fill_null("insularity", 1.0).alias("insularity"),
        "n_spam",
        "n_good",
    )
