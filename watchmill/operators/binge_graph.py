"""Graph algorithms over binge transitions between movies.

A *transition* is a directed edge from one movie to a different one that the same user binged right after it.
Functions that take ``transitions`` expect the result of ``count_binge_transitions``. The iterative algorithms
checkpoint each iteration to truncate lineage, so plans stay short and a lost executor costs at most one iteration.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    inline,
    lit,
    min_by,
    posexplode,
    struct,
    try_divide,
    when,
    xxhash64,
)

from watchmill.functions.numbers import total
from watchmill.scaling.joins import RepeatedJoin
from watchmill.scaling.scratch import checkpoint
from watchmill.scaling.windows import top_per_group

_LAYERS_PER_CHECKPOINT = 8


def count_binge_transitions(gaps: DataFrame) -> DataFrame:
    """Count the transitions (``step_count``) from each ``movie_id`` to each ``next_movie_id`` across all users."""
    return (
        gaps.filter(col("is_binge") & (col("prev_movie_id") != col("movie_id")))
        .groupBy(
            col("prev_movie_id").alias("movie_id"),
            col("movie_id").alias("next_movie_id"),
        )
        .agg(F.count("*").alias("step_count"))
    )


def _get_top_transitions(transitions: DataFrame, top_n: int) -> DataFrame:
    transitions = checkpoint(transitions)
    top_transitions = top_per_group(
        transitions, ["movie_id"], [desc("step_count"), "next_movie_id"], top_n
    )
    return top_transitions.join(
        transitions.groupBy("movie_id").agg(F.sum("step_count").alias("steps_out")),
        "movie_id",
    )


def rank_next_movies(transitions: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each movie's ``top_n`` most frequent next movies, with their share of its outgoing transitions."""
    share = (col("step_count") / col("steps_out")).alias("step_share")
    return _get_top_transitions(transitions, top_n).select(
        "movie_id", "position", "next_movie_id", "step_count", share
    )


def compute_pagerank(
    transitions: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank for all movies in the graph, redistributing dangling nodes' scores uniformly."""
    transitions = checkpoint(transitions)
    side = col("side")
    weight = col("step_count")
    score = col("score")
    endpoints = transitions.select(
        weight, posexplode(array("next_movie_id", "movie_id")).alias("side", "movie_id")
    )
    movies = checkpoint(
        endpoints.groupBy("movie_id").agg(
            total(when(side == 0, weight)).alias("steps_in"),
            total(when(side == 1, weight)).alias("steps_out"),
        )
    )
    movie_count = movies.count()
    scores = movies.withColumn("score", lit(1 / max(movie_count, 1)))
    with RepeatedJoin(transitions, "movie_id") as out_edges:
        for _ in range(iterations if movie_count else 0):
            dangling_mass = (
                scores.filter(col("steps_out") == 0).agg(total(score)).scalar()
            )
            score_per_transition = scores.select(
                "movie_id", try_divide(score, "steps_out").alias("per_step")
            )
            contributions = out_edges.shuffle_join(score_per_transition).select(
                col("next_movie_id").alias("movie_id"),
                (col("per_step") * weight).alias("received"),
            )
            aggregated = (
                contributions.unionByName(movies, allowMissingColumns=True)
                .groupBy("movie_id")
                .agg(
                    *(
                        total(name).alias(name)
                        for name in ("steps_in", "steps_out", "received")
                    )
                )
            )
            new_score = (1 - damping) / movie_count + damping * (
                col("received") + dangling_mass / movie_count
            )
            scores = checkpoint(
                aggregated.select(*movies.columns, new_score.alias("score"))
            )
    return scores


def filter_frequent_edges(
    transitions: DataFrame, min_count: int = 3, share_denominator: int = 5
) -> DataFrame:
    """Keep edges with at least ``min_count`` transitions and ``1 / share_denominator`` of their source's total."""
    weight = col("step_count")
    # At most share_denominator edges per movie can reach that share, so taking that many top edges covers them all.
    return (
        _get_top_transitions(transitions, share_denominator)
        .filter(
            (weight >= min_count) & (weight * share_denominator >= col("steps_out"))
        )
        .select("movie_id", "next_movie_id")
    )


def find_connected_components(directed_edges: DataFrame) -> DataFrame:
    """Find the weakly connected components of the graph, each identified by its lowest movie ID.

    Each iteration merges every node into the node with the lowest hash among itself and its neighbours, then
    remaps the edges to the merged nodes, until no edges remain. Using a new hash each iteration shrinks the graph
    by a constant factor on average, so even a long path takes a logarithmic number of iterations (randomised
    contraction; Bögeholz, Brand and Todor, 2020).
    """
    node = col("node")
    neighbour = col("neighbour")
    forward_edges = directed_edges.select(
        col("movie_id").alias("node"), col("next_movie_id").alias("neighbour")
    )
    both_directions = array(
        struct(node, neighbour),
        struct(neighbour.alias("node"), node.alias("neighbour")),
    )
    edges = checkpoint(forward_edges.select(inline(both_directions)))
    members = edges.select(node.alias("movie_id"), node).distinct()
    edge_count = initial_edge_count = edges.count()
    for iteration in count():
        if not edge_count:
            break
        candidates = edges.select(node, explode(array(node, neighbour)).alias("choice"))
        mapping = checkpoint(
            candidates.groupBy(node).agg(
                min_by("choice", xxhash64("choice", lit(iteration))).alias("into")
            )
        )
        members = checkpoint(_merged(members, mapping, edge_count))
        # Edges are symmetric, so remap one endpoint, reverse the edges, then remap the other.
        reversed_edges = _merged(edges, mapping, edge_count).select(
            neighbour.alias("node"), node.alias("neighbour")
        )
        edges = checkpoint(
            _merged(reversed_edges, mapping, edge_count)
            .filter(node != neighbour)
            .distinct()
        )
        edge_count = edges.count()
    components = members.groupBy(node).agg(
        F.min("movie_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return (
        RepeatedJoin(members, "node")
        .join(components, max_rows=initial_edge_count)
        .drop("node")
    )


def _merged(df: DataFrame, mapping: DataFrame, max_mapping_rows: int) -> DataFrame:
    joined = RepeatedJoin(df, "node").join(mapping, max_mapping_rows, "left")
    return joined.withColumn("node", coalesce("into", "node")).drop("into")


def get_most_played_movie(plays: DataFrame) -> DataFrame:
    """Return the ``movie_id`` with the most plays, breaking ties by lowest ID."""
    return (
        plays.groupBy("movie_id")
        .count()
        .orderBy(desc("count"), "movie_id")
        .limit(1)
        .select("movie_id")
    )


def reach(transitions: DataFrame, sources: DataFrame) -> DataFrame:
    """Find all movies reachable from ``sources`` using breadth-first search with no depth limit.

    ``hops`` is the shortest path length, and ``via_movie_id`` is the lowest-ID predecessor on a shortest path.
    """
    initial_columns = {"hops": lit(0), "via_movie_id": lit(None).cast("bigint")}
    visited = frontier = checkpoint(
        sources.select("movie_id").distinct().withColumns(initial_columns)
    )
    with RepeatedJoin(
        checkpoint(transitions.select("movie_id", "next_movie_id")), "movie_id"
    ) as out_edges:
        for hops in count(1):
            frontier_size = frontier.count()
            if not frontier_size:
                return visited
            frontier = checkpoint(
                out_edges.join(frontier.select("movie_id"), max_rows=frontier_size)
                .groupBy(col("next_movie_id").alias("movie_id"))
                .agg(lit(hops).alias("hops"), F.min("movie_id").alias("via_movie_id"))
                .join(visited, "movie_id", "left_anti")
            )
            visited = visited.unionByName(frontier)
            if hops % _LAYERS_PER_CHECKPOINT == 0:
                visited = checkpoint(visited.hint("rebalance"))
