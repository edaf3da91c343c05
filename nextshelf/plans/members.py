"""Look-alike search among members described by sparse feature bags."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextshelf.jobs.lookalikes import hash_family
from nextshelf.neighbours.approximate import search_cost
from nextshelf.neighbours.bucket_index import BucketIndex
from nextshelf.neighbours.exact import Query, knn_join, knn_query
from nextshelf.neighbours.families import MinHash, band_signatures
from nextshelf.plans import inputs
from nextshelf.runtime import create_scratch_dir


def _filter_nonempty_vectors(members: DataFrame) -> DataFrame:
    return members.filter(F.size("vector.indices") > 0)


def _find_target_neighbours(
    spark: SparkSession, data_dir: str, metric: str
) -> DataFrame:
    members = inputs.load_member_vectors(spark, data_dir)
    targets = members.filter(F.col("cohort") == "target")
    return knn_join(targets, members, 100, metric).withColumnRenamed("id", "member_id")


def member_sparse_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each member's feature bag as a sparse vector over the feature vocabulary."""
    members = inputs.load_member_vectors(spark, data_dir)
    return members.selectExpr(
        "id as member_id", "vector.indices", "vector.values as feature_values"
    )


def target_neighbours_jaccard_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each target member's exact 100 nearest neighbours by Jaccard distance."""
    return _find_target_neighbours(spark, data_dir, "jaccard")


def target_neighbours_euclidean_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each target member's exact 100 nearest neighbours by Euclidean distance."""
    return _find_target_neighbours(spark, data_dir, "l2")


def _find_nearest_to_first_member(
    members: DataFrame, search_fn: Callable[[Query, str], DataFrame]
) -> DataFrame:
    first_vector = (
        _filter_nonempty_vectors(members).orderBy("id").select("vector.*").first()
    )
    query = dict(zip(*first_vector)) if first_vector else {}
    results = [
        search_fn(query, metric).withColumn("metric", F.lit(metric))
        for metric in ("cosine", "jaccard", "l2")
    ]
    neighbours = reduce(DataFrame.union, results).filter(
        F.lit(first_vector is not None)
    )
    return neighbours.select(
        "metric", F.col("id").alias("member_id"), "place", "distance"
    )


def nearest_to_vector_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 100 nearest neighbours of the first member with features by cosine, Jaccard and L2 distance."""
    members = inputs.load_member_vectors(spark, data_dir)
    return _find_nearest_to_first_member(
        members, lambda query, metric: knn_query(members, query, 100, metric)
    )


def nearest_members_approximate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to 100 neighbours per metric among members sharing an LSH bucket with the first member with features."""
    members = inputs.load_member_vectors(spark, data_dir)
    member_count = members.count()

    def search(query: Query, metric: str) -> DataFrame:
        return BucketIndex.build(
            members,
            hash_family(metric, member_count),
            create_scratch_dir(spark, "index"),
        ).nearest(query, 100)

    return _find_nearest_to_first_member(members, search)


def target_search_cost_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the targets, candidates and comparisons in each MinHash bucket that a look-alike search would probe."""
    members = inputs.load_member_vectors(spark, data_dir)
    return search_cost(
        members, F.col("cohort") == "target", hash_family("jaccard", members.count())
    )


def minhash_band_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 16 MinHash band signatures per member. Overlapping feature sets tend to share at least one."""
    members = _filter_nonempty_vectors(inputs.load_member_vectors(spark, data_dir))
    return band_signatures(members, MinHash()).withColumnRenamed("id", "member_id")


SPARSE_VECTORS_SQL = f"""
WITH {inputs.MEMBER_COORDINATES_SQL}
SELECT member_id, coalesce(list(idx ORDER BY idx) FILTER (idx IS NOT NULL), []) AS indices,
       coalesce(list(x ORDER BY idx) FILTER (idx IS NOT NULL), []) AS feature_values
FROM member_bags LEFT JOIN coordinates USING (member_id) GROUP BY member_id"""

MEMBER_SIZES_SQL = f"""{inputs.MEMBER_COORDINATES_SQL},
members AS (
  SELECT member_id, cohort, count(idx) AS n, coalesce(sum(x * x), 0) AS squares
  FROM member_bags LEFT JOIN coordinates USING (member_id) GROUP BY ALL)"""

SOURCE_DISTANCES_SQL = """
shared AS (
  SELECT a.member_id AS a_id, b.member_id AS b_id, count(*) AS n, sum(a.x * b.x) AS dot,
         sum((a.x - b.x) ** 2) AS apart, sum(a.x * a.x) AS a_squares, sum(b.x * b.x) AS b_squares
  FROM sources JOIN coordinates a USING (member_id) JOIN coordinates b ON a.idx = b.idx GROUP BY ALL),
distances AS (
  SELECT a.member_id, b.member_id AS candidate_id,
         round(1 - abs(coalesce(dot, 0)) / nullif(sqrt(a.squares * b.squares), 0), 9) AS cosine,
         if(a.n * b.n > 0, 1 - coalesce(s.n, 0) / (a.n + b.n - coalesce(s.n, 0)), NULL) AS jaccard,
         round(sqrt(coalesce(apart, 0) + if(s.n = a.n, 0, a.squares - coalesce(a_squares, 0))
                                       + if(s.n = b.n, 0, b.squares - coalesce(b_squares, 0))), 9) AS l2
  FROM sources a CROSS JOIN members b LEFT JOIN shared s ON a_id = a.member_id AND b_id = b.member_id)"""


def neighbours_sql(metric: str, source_condition: str) -> str:
    return f"""
WITH {MEMBER_SIZES_SQL}, sources AS (SELECT * FROM members WHERE {source_condition}), {SOURCE_DISTANCES_SQL}
SELECT member_id, candidate_id, {metric} AS distance FROM distances
WHERE member_id <> candidate_id AND {metric} IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY distance, candidate_id) <= 100"""


TARGET_JACCARD_NEIGHBOURS_SQL = neighbours_sql("jaccard", "cohort = 'target'")

TARGET_EUCLIDEAN_NEIGHBOURS_SQL = neighbours_sql("l2", "cohort = 'target'")

NEAREST_TO_FIRST_MEMBER_SQL = f"""
WITH {MEMBER_SIZES_SQL}, sources AS (SELECT * FROM members WHERE n > 0 ORDER BY member_id LIMIT 1),
{SOURCE_DISTANCES_SQL}
SELECT metric, candidate_id AS member_id,
       row_number() OVER (PARTITION BY metric ORDER BY round(d, 9), candidate_id)::INT AS place, round(d, 9) AS distance
FROM distances UNPIVOT (d FOR metric IN (cosine, jaccard, l2)) QUALIFY place <= 100"""
