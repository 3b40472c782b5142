"""Trust and distrust propagation over links. Uses the same notation as ``pagerank``."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, desc, lit, try_divide, when

from linkrank.functions.numeric import portable_uniform
from linkrank.graph import Graph
from linkrank.operators import forecast
from linkrank.operators.pagerank import (
    RESET_PROB,
    damped_inflow,
    damping_factor,
    next_rank,
    pagerank,
    divide_by_out_degree,
)
from linkrank.operators.resident import open_loop
from linkrank.operators.routes import iterate, open_routes, previous_value
from linkrank.operators.tiles import (
    Iteration,
    VertexColumns,
    constant_columns,
    select_columns,
    open_tiles,
    repeat_iteration,
)
from linkrank.scratch import checkpoint_with_metrics

DEFAULT_SEED = 42

# Trust below this threshold may be decaying toward zero, so it needs full precision.
MIN_PREDICTED_TRUST = 2.0**-5

# The final iterations send raw doubles, so quantization does not perturb otherwise exact sums.
PLAIN_ITERATIONS = 2


def random_scores(vertices: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Return ``id, score``, with a uniform score in [0, 1) that depends only on the id and seed."""
    return vertices.select("id", portable_uniform("id", seed).alias("score"))


def get_valid_priors(scores: DataFrame) -> DataFrame:
    """Return ``id, prior`` with each id's maximum ``score`` in [0, 1), ignoring null and NaN."""
    valid_scores = scores.where((col("score") >= 0) & (col("score") < 1))
    return valid_scores.groupBy("id").agg(F.max("score").alias("prior"))


def review_labels(reviews: DataFrame) -> DataFrame:
    """Return ``id, is_spam`` for pages reviewed as good or spam. Spam verdicts take precedence."""
    labeled = reviews.where(col("verdict").isin("good", "spam"))
    return labeled.groupBy("id").agg(bool_or(col("verdict") == "spam").alias("is_spam"))


def trusted_pages(reviews: DataFrame) -> DataFrame:
    """Return the ``id`` of each page with a good verdict and no spam verdict."""
    return review_labels(reviews).where(~col("is_spam")).select("id")


def spam_pages(reviews: DataFrame) -> DataFrame:
    """Return the ``id`` of each page with a spam verdict."""
    return review_labels(reviews).where("is_spam").select("id")


def trust_iteration() -> Iteration:
    """Build one ``trustrank`` iteration. The tiles must have ``prior`` as a constant."""
    damping = damping_factor(RESET_PROB)

    def retain_state(pages: VertexColumns) -> VertexColumns:
        return {"unlinked_trust": pages["trust"][pages["in_degree"] == 0]}

    def update(pages: VertexColumns, received: VertexColumns) -> VertexColumns:
        propagated = damping * received["trust"]
        propagated[pages["in_degree"] == 0] = pages["unlinked_trust"]
        return {"trust": propagated + RESET_PROB * known_priors(pages)["prior"]}

    return Iteration(update, divide_by_out_degree("trust"), stay=retain_state)


def _delta_encoded_iteration(unit: float) -> Iteration:
    """Build a ``trust_iteration`` that sends non-vanishing trust as deltas from a forecast."""
    damping = damping_factor(RESET_PROB)
    base_iteration = trust_iteration()

    def encode_deltas(pages: VertexColumns) -> VertexColumns:
        sent_trend, received_trend = (
            pages.get(name) or forecast.no_trend(pages) for name in ("told", "heard")
        )
        trust = pages["trust"]
        contribution = base_iteration.forward(pages)["trust"]
        decay = pages.get("decay", 0.0)
        has_trust_source = (pages["prior"] > 0) | (pages["in_degree"] == 0)
        has_trust_source |= forecast.forecast_inflow(received_trend) > 0
        meets_threshold = (trust >= MIN_PREDICTED_TRUST) & (
            contribution >= forecast.MIN_SHARE
        )
        use_forecast = has_trust_source & meets_threshold & np.isfinite(trust)
        deltas = forecast.correction(
            sent_trend, decay, np.where(use_forecast, contribution, 0.0), unit
        )
        new_sent_trend = forecast.corrected(sent_trend, decay, deltas * unit)
        return {
            "sent": (deltas, contribution, ~use_forecast),
            "told": new_sent_trend,
            "heard": received_trend,
            "decay": decay,
            **forecast.decay_votes(sent_trend, new_sent_trend),
        }

    def retain_state(pages: VertexColumns) -> VertexColumns:
        return base_iteration.stay(pages) | select_columns("told", "heard")(pages)

    def update(pages: VertexColumns, received: VertexColumns) -> VertexColumns:
        received_trend = forecast.corrected(
            pages["heard"], pages["decay"], received["corrections"] * unit
        )
        inflow = forecast.forecast_inflow(received_trend) + received["plain"]
        decay = forecast.agreed_decay(pages, damping)
        trends = {"told": pages["told"], "heard": received_trend, "decay": decay}
        return base_iteration.update(pages, {"trust": inflow}) | trends

    return Iteration(
        update,
        select_columns("sent"),
        stay=retain_state,
        pooled=["votes", "n_votes"],
        pack=forecast.pack,
        merge=forecast.merge,
        begin=encode_deltas,
    )


def known_priors(pages: VertexColumns) -> VertexColumns:
    """Return the ``prior`` of every vertex, filling missing values with 0."""
    return {"prior": np.where(np.isnan(pages["prior"]), 0.0, pages["prior"])}


def trustrank(
    graph: Graph,
    iterations: int = 100,
    priors: DataFrame | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Propagate trust from per-vertex priors and return ``id, prior, trust``.

    Trust starts at ``p`` and is updated to ``p * prior + (1 - p) * in(trust)``. A vertex without
    in-edges uses its previous trust as the second term, so its trust grows steadily and propagates
    downstream. ``priors`` has at most one ``id, prior`` row per id, and missing priors default to 0.
    If it is omitted, priors are generated randomly from ``seed``.

    Most contributions are sent as deltas from a forecast, quantized to 2^-40 in the early
    iterations and with increasing precision in the last 40; see ``forecast``.
    """
    final_steps = repeat_iteration(trust_iteration(), min(iterations, PLAIN_ITERATIONS))
    units = [
        forecast.unit_for(remaining, damping_factor(RESET_PROB))
        for remaining in range(len(final_steps), iterations)
    ]
    steps = [*map(_delta_encoded_iteration, reversed(units)), *final_steps]
    if priors is None:
        priors = random_scores(graph.vertices, seed).withColumnRenamed("score", "prior")
    with open_loop(graph, priors.select("id", "prior")) as loop:
        loop.run(steps, start=constant_columns(trust=RESET_PROB))
        return loop.table("prior double, trust double", known_priors)


def seeded_trustrank(
    graph: Graph, seeds: DataFrame, iterations: int = 20, reset_prob: float = RESET_PROB
) -> DataFrame:
    """Run personalized PageRank from ``seeds`` (``id``) and return ``id, is_seed, trust``.

    The initial and restart distributions are uniform over the seeds. This is TrustRank as
    published by Gyöngyi, Garcia-Molina and Pedersen (2004).
    """
    inflow = damped_inflow("trust", reset_prob)
    with open_routes(graph) as routes:
        flagged = _with_membership_flag(routes.ids, seeds, "is_seed")
        flagged, metrics = checkpoint_with_metrics(flagged, seeds=count_if("is_seed"))
        seed_weight = 1.0 / max(metrics["seeds"], 1)
        initial_state = flagged.withColumn(
            "trust", col("is_seed").cast("double") * seed_weight
        )
        trust = (
            reset_prob * seed_weight * previous_value("is_seed").cast("double") + inflow
        )
        step = routes.step(
            previous_value("is_seed").alias("is_seed"), trust.alias("trust")
        )
        return iterate(initial_state, step, iterations)


def distrust_rank(graph: Graph, spam: DataFrame, iterations: int = 20) -> DataFrame:
    """Return ``id, distrust``, propagated backward from ``spam`` pages to pages linking to them."""
    scores = seeded_trustrank(graph.reversed(), spam, iterations)
    return scores.select("id", col("trust").alias("distrust"))


def spam_mass(
    graph: Graph,
    trusted: DataFrame,
    iterations: int = 10,
    reset_prob: float = RESET_PROB,
) -> DataFrame:
    """Compute the fraction of each page's rank that originates outside ``trusted``.

    Returns ``id, rank, untrusted_rank, spam_mass``.
    """
    untrusted_rank = previous_value("base") + damped_inflow(
        "untrusted_rank", reset_prob
    )
    with open_routes(graph) as routes:
        base = when(col("trusted"), 0.0).otherwise(reset_prob)
        initial_state = _with_membership_flag(
            routes.ids, trusted, "trusted"
        ).withColumns({"base": base, "rank": lit(reset_prob), "untrusted_rank": base})
        step = routes.step(
            previous_value("base").alias("base"),
            next_rank(reset_prob),
            untrusted_rank.alias("untrusted_rank"),
        )
        ranks = iterate(initial_state, step, iterations)
    mass = try_divide("untrusted_rank", "rank")
    return ranks.select("id", "rank", "untrusted_rank", mass.alias("spam_mass"))


def rank_and_trust(
    graph: Graph, seeds: DataFrame, iterations: int = 20, reset_prob: float = RESET_PROB
) -> DataFrame:
    """Compute PageRank and TrustRank together and return ``id, pagerank, trustrank``.

    PageRank starts at 1 on every page. TrustRank starts at 1 on the ``seeds`` and 0 elsewhere.
    """
    damping = damping_factor(reset_prob)

    def get_initial_scores(pages: VertexColumns) -> VertexColumns:
        return {
            "pagerank": np.ones(len(pages["id"])),
            "trustrank": np.nan_to_num(pages["seed"]),
        }

    def update(pages: VertexColumns, received: VertexColumns) -> VertexColumns:
        return {
            name: reset_prob * x + damping * received[name]
            for name, x in get_initial_scores(pages).items()
        }

    steps = repeat_iteration(
        Iteration(update, divide_by_out_degree("pagerank", "trustrank")), iterations
    )
    with open_tiles(
        graph, seeds.select("id").distinct().withColumn("seed", lit(1.0))
    ) as tiles:
        return tiles.table(
            tiles.run(steps, start=get_initial_scores),
            "pagerank double, trustrank double",
        )


def review_candidates(
    graph: Graph, reviewed: DataFrame, k: int = 100, iterations: int = 10
) -> DataFrame:
    """Return ``id, score`` for the top ``k`` pages that are not in ``reviewed``.

    The score is PageRank on the reversed graph, which favors pages that propagate trust furthest.
    """
    scores = pagerank(graph.reversed(), iterations).withColumnRenamed("rank", "score")
    unreviewed = scores.join(reviewed.select("id").distinct(), "id", "left_anti")
    return unreviewed.orderBy(desc("score"), "id").limit(k)


def _with_membership_flag(
    ids: DataFrame, members: DataFrame, flag_col: str
) -> DataFrame:
    flags = members.select("id").distinct().withColumn(flag_col, lit(True))
    return ids.join(flags, "id", "left").fillna({flag_col: False})
