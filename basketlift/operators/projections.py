"""An approximate nearest-neighbour join for high-dimensional data, using MLlib's random-projection LSH.

Tiles and grids split on single axes, which prunes little at around twenty dimensions. Here a bucket is one
interval on each of several random projections, so nearby points tend to collide. Each hash table raises the
chance of a collision, and tables are added until recall, measured against the exact search, is high enough.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.ml.feature import BucketedRandomProjectionLSH
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlift.operators.nearest import NearestNeighbourJoin
from basketlift.operators.salting import lookup_join
from basketlift.sources.scratch import materialize_table
from basketlift.sources.tally import ObservedMetrics

log = logging.getLogger(__name__)

BUCKET_ROWS = 512
TABLES_PER_ROUND = 4
MOST_ROUNDS = 8
# Maximum number of queries sampled to estimate recall, which gives an error of about half a percent.
NUM_PROBES = 2000

# Ranks range from 0 to 1. An interval this wide holds about half of a block and 90% of close pairs.
_SLAB_WIDTH = 0.5
_FLOAT_EPSILON = 1e-12
_ROW_COLUMNS = ("id", "point", "scale")


@dataclass(frozen=True)
class ProjectionJoin:
    """Finds one approximate nearest neighbour per query, from the same inputs as `NearestNeighbourJoin`.

    A match is accepted only if it is within `tolerance` of its query, which bounds the distance error.
    The remaining queries fall back to exact search. If the accepted matches do not reach the target
    `recall` within `MOST_ROUNDS`, all queries do. Results are deterministic for a given input and `seed`.
    """

    block: Sequence[str]
    weights: Sequence[Fraction]
    recall: float
    tolerance: float
    seed: int = 0
    bucket_rows: int = BUCKET_ROWS

    def __call__(self, queries: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return the block columns, `id`, `place` (always 0), `neighbour` and its exact `distance`."""
        matches = self.accepted(queries, candidates)
        unmatched = materialize_table(
            queries.join(matches, [*self.block, "id"], "left_anti")
        )
        return matches.union(
            NearestNeighbourJoin(self.block, self.weights)(unmatched, candidates)
        )

    def accepted(self, queries: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return the accepted LSH matches, without the exact-search fallback."""
        block = list(self.block)
        query_keys = [*self.block, "id"]
        # Each projection roughly halves the bucket size.
        depth = F.greatest(
            F.ceil(F.log2(F.count("*") / self.bucket_rows)), F.lit(1)
        ).alias("depth")
        query_df, candidate_df = (
            df.select(*block, *_ROW_COLUMNS) for df in (queries, candidates)
        )
        combined = query_df.withColumn("is_query", F.lit(True)).union(
            candidate_df.withColumn("is_query", F.lit(False))
        )
        with_depth = lookup_join(
            combined,
            candidates.groupBy(*block).agg(depth),
            block,
            "inner",
            spread_by=["id"],
        )
        metrics = ObservedMetrics(
            with_depth, depth=F.max("depth"), queries=F.count_if("is_query")
        )
        points = materialize_table(metrics.rows)

        query_hash = F.xxhash64(F.lit(self.seed), *query_keys)
        sampled = points.filter("is_query").filter(
            F.pmod(query_hash, F.lit(max(metrics["queries"], 1))) < NUM_PROBES
        )
        probes = materialize_table(sampled.orderBy(query_hash).limit(NUM_PROBES))
        nearest = materialize_table(
            NearestNeighbourJoin(block, self.weights)(probes, candidates)
        )
        ground_truth = F.broadcast(nearest.selectExpr(*query_keys, "distance AS least"))
        matches = nearest.limit(0)
        for round_idx in range(MOST_ROUNDS if metrics["queries"] else 0):
            matches = materialize_table(
                matches.union(
                    self._search_tables(
                        points, metrics["depth"], self.seed * MOST_ROUNDS + round_idx
                    )
                )
                .filter(F.col("distance") <= self.tolerance)
                .groupBy(*query_keys, "place")
                .agg(F.min(F.struct("distance", "neighbour")).alias("best"))
                .select(*query_keys, "place", "best.neighbour", "best.distance")
            )
            is_hit = F.col("distance") <= F.col("least") + _FLOAT_EPSILON
            hits, total = (
                matches.join(ground_truth, query_keys)
                .agg(F.count_if(is_hit), F.count("*"))
                .first()
            )
            log.info(
                "%d tables find the nearest for %d of %d",
                (round_idx + 1) * TABLES_PER_ROUND,
                hits,
                total,
            )
            if hits >= self.recall * total:
                return matches
        return matches.limit(0)

    def _search_tables(self, points: DataFrame, depth: int, seed: int) -> DataFrame:
        """Build one round of hash tables and return each query's nearest candidate in each of its buckets."""
        weights = list(map(float, self.weights))
        coord_exprs = [
            f"point[{axis}] / scale[{axis}] * {weight}D"
            for axis, weight in enumerate(weights)
        ]
        vectors = points.withColumn(
            "vector", array_to_vector(F.expr(f"array({', '.join(coord_exprs)})"))
        )
        lsh = BucketedRandomProjectionLSH(
            inputCol="vector",
            outputCol="hashes",
            numHashTables=TABLES_PER_ROUND * depth,
            bucketLength=_SLAB_WIDTH * math.hypot(*weights) / math.sqrt(len(weights)),
            seed=seed,
        )
        # MLlib's built-in join treats each projection as a table and would enumerate all pairs in each interval.
        bucket_exprs = [
            f"xxhash64({n}, slice(slabs, {n * depth + 1}, depth))"
            for n in range(TABLES_PER_ROUND)
        ]
        hashed = materialize_table(
            lsh.fit(vectors)
            .transform(vectors)
            .withColumn(
                "slabs",
                F.transform(
                    "hashes", lambda hash_vector: vector_to_array(hash_vector)[0]
                ),
            )
            .selectExpr(*points.columns, f"array({', '.join(bucket_exprs)}) AS buckets")
        ).withColumn("bucket", F.explode("buckets"))
        nearest_join = NearestNeighbourJoin([*self.block, "bucket"], self.weights)
        return nearest_join(
            hashed.filter("is_query"), hashed.filter("NOT is_query")
        ).drop("bucket")
