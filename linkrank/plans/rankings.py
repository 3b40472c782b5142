"""Queries that score the pages of a crawl."""

from pyspark.sql import DataFrame, SparkSession

from linkrank import jobs
from linkrank.operators import hits, hosts, pagerank, trust
from linkrank.operators.personalized import personalized_pagerank
from linkrank.operators.score_table import build_score_table
from linkrank.scratch import resolve_output_folder
from linkrank.sources.crawl import Crawl
from linkrank.sources.snapshots import SnapshotTable


def page_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank for 10 iterations."""
    return pagerank.pagerank(Crawl(spark, data_dir).graph(), iterations=10)


def pagerank_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run cumulative PageRank for 10 iterations."""
    return pagerank.cumulative_pagerank(Crawl(spark, data_dir).graph(), iterations=10)


def pagerank_gated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run threshold-gated PageRank for at most 10 iterations."""
    return pagerank.gated_pagerank(
        Crawl(spark, data_dir).graph(), iterations=10, threshold=0.1
    )


def pagerank_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank until it converges to within 0.01% of its fixed point."""
    return pagerank.converged_pagerank(Crawl(spark, data_dir).graph(), tolerance=1e-4)


def pagerank_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank for 30 iterations, normalized to a probability distribution."""
    return pagerank.normalized_pagerank(Crawl(spark, data_dir).graph(), iterations=30)


def pagerank_reset_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank for 10 iterations with reset probabilities of 5, 15, 30 and 50 percent."""
    reset_probs = {percent: percent / 100 for percent in (5, 15, 30, 50)}
    ranks = pagerank.pagerank_sweep(
        Crawl(spark, data_dir).graph(), reset_probs, iterations=10
    )
    return ranks.withColumnRenamed("setting", "reset_percent")


def pagerank_convergence_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return convergence metrics for each of 30 PageRank iterations."""
    return pagerank.convergence_trace(Crawl(spark, data_dir).graph(), iterations=30)


def pagerank_resume_after_stop(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish PageRank after 30 iterations, stopping at 12 and resuming from the checkpoint."""
    graph = Crawl(spark, data_dir).graph()
    checkpoint_dir = resolve_output_folder(spark, out, "progress")
    pagerank.resumable_pagerank(graph, checkpoint_dir, iterations=30, stop_after=12)
    ranks = pagerank.resumable_pagerank(graph, checkpoint_dir, iterations=30)
    return SnapshotTable(spark, resolve_output_folder(spark, out, "ranks")).publish(
        ranks
    )


def pagerank_incremental(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish converged ranks, refresh them from link events and return both (0.1% tolerance)."""
    crawl = Crawl(spark, data_dir)
    table = SnapshotTable(spark, resolve_output_folder(spark, out, "ranks"))
    graph = crawl.graph()
    old_ranks = table.publish(pagerank.converged_pagerank(graph, tolerance=1e-3))
    new_ranks = jobs.refresh_ranks(
        graph, crawl.table("link_events"), table, tolerance=1e-3
    )
    joined = old_ranks.toDF("id", "old_rank").join(
        new_ranks.toDF("id", "new_rank"), "id", "right"
    )
    # A new page had no links before the events, so its old rank is the reset probability.
    return joined.fillna({"old_rank": pagerank.RESET_PROB})


def topic_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 10 iterations of personalized PageRank for each topic."""
    crawl = Crawl(spark, data_dir)
    return pagerank.topic_pagerank(
        crawl.graph(), crawl.table("topic_roots"), iterations=10
    )


def host_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank on the host graph for 10 iterations."""
    crawl = Crawl(spark, data_dir)
    page_hosts = hosts.page_hosts(crawl.table("web_pages"))
    return hosts.host_pagerank(crawl.link_graph(), page_hosts, iterations=10)


def approx_personalized_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source page's top destinations by approximate personalized PageRank."""
    graph = Crawl(spark, data_dir).link_graph()
    return personalized_pagerank(graph, max_error=0.02, min_score=0.01)


def random_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a deterministic pseudorandom trust prior for every vertex."""
    return trust.random_scores(Crawl(spark, data_dir).graph().vertices)


def trustrank_random_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run TrustRank for 100 iterations with random priors."""
    return trust.trustrank(Crawl(spark, data_dir).graph(), iterations=100).select(
        "id", "trust"
    )


def trustrank_given_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run TrustRank for 100 iterations with the stored priors."""
    crawl = Crawl(spark, data_dir)
    priors = trust.get_valid_priors(crawl.table("trust_priors"))
    return trust.trustrank(crawl.graph(), iterations=100, priors=priors).select(
        "id", "trust"
    )


def trustrank_from_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run TrustRank for 20 iterations, seeded with the pages reviewed as good."""
    crawl = Crawl(spark, data_dir)
    seeds = trust.trusted_pages(crawl.table("page_reviews"))
    scores = trust.seeded_trustrank(crawl.graph(), seeds, iterations=20)
    return scores.withColumnRenamed("is_seed", "trusted")


def distrust_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate distrust from known spam along reversed edges for 20 iterations."""
    crawl = Crawl(spark, data_dir)
    spam = trust.spam_pages(crawl.table("page_reviews"))
    return trust.distrust_rank(crawl.graph(), spam, iterations=20)


def spam_mass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each page's PageRank that originates outside the trusted set."""
    crawl = Crawl(spark, data_dir)
    trusted = trust.trusted_pages(crawl.table("page_reviews"))
    return trust.spam_mass(crawl.graph(), trusted, iterations=10)


def review_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 unreviewed pages by inverse PageRank as TrustRank seed candidates."""
    crawl = Crawl(spark, data_dir)
    return trust.review_candidates(
        crawl.graph(), crawl.table("page_reviews"), k=100, iterations=10
    )


def hits_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return page names with authority and hub scores after 9 square-root HITS iterations."""
    return jobs.named_hits(Crawl(spark, data_dir).graph(), iteration_limit=10)


def hits_mutual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run HITS with mutually reinforcing hub and authority scores for 20 iterations."""
    return hits.mutual_hits(Crawl(spark, data_dir).graph(), iterations=20)


def topic_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run HITS for 10 iterations on the base set expanded from each topic's root pages."""
    crawl = Crawl(spark, data_dir)
    return hits.topic_hits(
        crawl.link_graph(), crawl.table("topic_roots"), iterations=10
    )


def salsa_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SALSA (random-walk) hub and authority scores after 10 iterations."""
    return hits.salsa(Crawl(spark, data_dir).link_graph(), iterations=10)


def page_score_table(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish one table with every page's PageRank, trust, authority and hub scores."""
    crawl = Crawl(spark, data_dir)
    priors = trust.get_valid_priors(crawl.table("trust_priors"))
    scores = build_score_table(crawl.graph(), priors, iterations=10)
    table = SnapshotTable(spark, resolve_output_folder(spark, out, "scores"))
    return table.publish(scores.select("id", "rank", "trust", "authority", "hub"))
