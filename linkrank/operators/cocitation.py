"""Related pages: those that many of the same sources link to.

The result is exact, yet the targets of a hub, a source with many links, are not paired up. Each
page carries a short list of its largest hubs; all its other in-links are *direct*.

* A direct link is paired with the other links of its source. The listed hubs that such a pair
  shares are added by intersecting two lists.
* Other pairs matter only if they share two listed hubs; take the two smallest. Their count
  depends only on which larger hubs link to each. All pages under the two that agree in this are
  interchangeable, so they are compared as one class, and only its smallest ids can win a place.
  Hubs that overlap by chance have few pages in common, and those that mirror each other few
  classes. A page skips the classes that are too short to reach its k-th best count so far.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_intersect,
    array_size,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
)

from linkrank.functions.columns import explode_rows, fill_null
from linkrank.graph import Graph
from linkrank.operators.ordering import top_per_group
from linkrank.operators.skew import fanout_join, salted_join
from linkrank.scratch import stage

MIN_SHARED_SOURCES = 2

# Rows of one key that a task compares with all the others.
BLOCK_ROWS = 500


def cocited_pages(
    graph: Graph, k: int = 5, hub_degree: int = 64, listed_hubs: int = 32
) -> DataFrame:
    """``id, related_id, shared_sources, position``: each page's ``k`` most related pages.

    Ties go to the smaller id. ``hub_degree``, the number of targets above which a source is a
    hub, and the length of the lists affect only the running time.
    """
    links = stage(graph.simple_links().withColumnRenamed("dst", "id"))
    lists = stage(hub_lists(links, hub_degree, listed_hubs))

    def best(candidates: DataFrame) -> DataFrame:
        return top_per_group(
            candidates, ["id"], [desc("shared_sources"), "related_id"], k
        )

    counted = stage(best(_pairs_via_direct_links(links, lists)))
    floors = counted.where(col("position") == k).selectExpr(
        "id", "shared_sources AS floor"
    )
    # Counts from the hub classes are lower bounds; each winner's true count is among them.
    candidates = counted.drop("position").unionByName(
        _pairs_via_listed_hubs(lists, floors, k)
    )
    shared = F.max("shared_sources").alias("shared_sources")
    return best(candidates.groupBy("id", "related_id").agg(shared))


def hub_lists(links: DataFrame, hub_degree: int, length: int) -> DataFrame:
    """``id, hubs``: the largest hubs among each page's sources in ``src, id``, largest first."""
    sizes = stage(links.groupBy("src").count().where(col("count") > hub_degree))
    order = [desc("count"), "src"]
    largest = top_per_group(salted_join(links, sizes, "src"), ["id"], order, length)
    in_order = sort_array(collect_list(struct("position", "src")))["src"]
    return largest.groupBy("id").agg(in_order.alias("hubs"))


def class_members(lists: DataFrame) -> DataFrame:
    """``id, class``: for each two hubs of a page, its list up to the first, and the second."""
    return (
        lists.select("id", "hubs", posexplode("hubs").alias("n_larger", "smallest"))
        .where(col("n_larger") > 0)
        .withColumn("length", explode(sequence(lit(1), "n_larger")))
        .select("id", array_append(F.slice("hubs", 1, col("length")), col("smallest")))
        .toDF("id", "class")
    )


def pair_classes(asking: DataFrame, members: DataFrame, k: int) -> DataFrame:
    """Each asking ``class`` with every ``other_class`` under the same two hubs, and its leaders."""
    two_hubs = F.slice("class", -MIN_SHARED_SOURCES, MIN_SHARED_SOURCES)
    # One more than k, because a page may meet itself among the leaders.
    leaders = top_per_group(members, ["class"], ["id"], k + 1)
    others = leaders.groupBy("class").agg(collect_list("id").alias("leaders"))
    others = others.withColumn("under", two_hubs).withColumnRenamed(
        "class", "other_class"
    )
    classes = stage(asking.select("class").distinct().withColumn("under", two_hubs))
    return fanout_join(classes, others, "under", BLOCK_ROWS)


def _pairs_via_direct_links(links: DataFrame, lists: DataFrame) -> DataFrame:
    listed = fill_null(array_contains("hubs", col("src")), False).alias("listed")
    cited = stage(
        salted_join(links, lists, "id", "left").select("src", "id", "hubs", listed)
    )
    direct = (
        cited.where(~col("listed"))
        .drop("listed")
        .toDF("src", "related_id", "related_hubs")
    )
    one = col("id")
    other = col("related_id")
    shared = col("shared_sources")
    shared_hubs = fill_null(array_size(array_intersect("hubs", "related_hubs")), 0)
    pairs = (
        fanout_join(cited, direct, "src", BLOCK_ROWS)
        .where(col("listed") | (one < other))
        .groupBy(
            least(one, other).alias("id"), greatest(one, other).alias("related_id")
        )
        .agg((count("*") + F.max(shared_hubs)).alias("shared_sources"))
        .where(shared >= MIN_SHARED_SOURCES)
    )
    return pairs.select(
        explode_rows(
            {"id": one, "related_id": other, "shared_sources": shared},
            {"id": other, "related_id": one, "shared_sources": shared},
        )
    )


def _pairs_via_listed_hubs(lists: DataFrame, floors: DataFrame, k: int) -> DataFrame:
    members = class_members(lists)
    long_enough = array_size("class") >= fill_null("floor", 0)
    asking = stage(members.join(floors, "id", "left").where(long_enough).drop("floor"))
    shared = array_size(array_intersect("class", "other_class")).cast("long")
    compared = pair_classes(asking, members, k).withColumn("shared_sources", shared)
    compared = compared.select(
        "class", explode("leaders").alias("related_id"), "shared_sources"
    )
    offers = top_per_group(
        compared, ["class"], [desc("shared_sources"), "related_id"], k + 1
    )
    related = salted_join(asking, offers, "class").where(col("id") != col("related_id"))
    return related.select("id", "related_id", "shared_sources")
