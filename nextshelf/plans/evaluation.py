"""Evaluation metrics for ranked lists and click predictions scored by external models."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextshelf.metrics import binary, diversity, ranking
from nextshelf.operators.lists import rank_lists
from nextshelf.runtime import measure
from nextshelf.sources.tables import load

logger = logging.getLogger(__name__)


def _load_scored_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "scored_lists")


def auc_validation_job(
    spark: SparkSession, data_dir: str, num_thresholds: int = 100
) -> DataFrame:
    """Compute the exact click prediction AUC and a threshold-grid approximation as a cross-check."""
    valid_df = binary.filter_valid_predictions(_load_scored_lists(spark, data_dir))
    trapezoid_auc = (
        binary.threshold_histogram(valid_df, num_thresholds)
        .agg(binary.trapezoid_area())
        .scalar()
    )
    exact_auc_df = binary.exact_auc(valid_df, "prediction").withColumnRenamed(
        "auc", "exact_auc"
    )
    comparison_df = exact_auc_df.withColumn("trapezoid_auc", trapezoid_auc)
    result = measure(
        comparison_df, gap=F.max(F.abs(F.col("exact_auc") - F.col("trapezoid_auc")))
    )
    logger.info(
        "the exact AUC and the AUC at %d thresholds differ by %s",
        num_thresholds,
        result.stats["gap"],
    )
    return result.frame


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC curve of the click predictions at thresholds 1, 0.99, ..., 0."""
    return binary.roc_points(_load_scored_lists(spark, data_dir))


def binary_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean cross-entropy of the scores (treated as logits) and of the click predictions."""
    return binary.log_losses(_load_scored_lists(spark, data_dir))


def grouped_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-list AUC and its mean weighted by list size."""
    return ranking.grouped_auc(_load_scored_lists(spark, data_dir))


def listwise_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-list softmax cross-entropy and its mean across lists."""
    return ranking.with_global_aggregates(
        ranking.softmax_losses(_load_scored_lists(spark, data_dir)),
        mean_loss=F.avg("loss"),
    )


def ranked_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the scored rows within each list, with both deterministic and random tie-breaking."""
    return rank_lists(
        _load_scored_lists(spark, data_dir).select(
            "row_id", "list_id", "item_id", "score"
        )
    )


def list_relevance_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-list reciprocal rank, precision and average precision at several cutoffs."""
    return ranking.relevance_metrics(_load_scored_lists(spark, data_dir))


def list_dcg_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-list weight, DCG and NDCG at several cutoffs."""
    return ranking.dcg_metrics(_load_scored_lists(spark, data_dir))


def ranking_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weighted mean NDCG, reciprocal rank and precision across all lists, per cutoff."""
    return ranking.ranking_summary(_load_scored_lists(spark, data_dir)).select(
        "k", "ndcg", "mrr", "precision"
    )


def ranking_map_dcg_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weighted mean average precision (MAP) and DCG across all lists, per cutoff."""
    return ranking.ranking_summary(_load_scored_lists(spark, data_dir)).select(
        "k", "map", "dcg"
    )


def average_relevance_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relevance-weighted mean position (ARP), per list and pooled across lists."""
    return ranking.relevance_position(_load_scored_lists(spark, data_dir))


def ordered_pair_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighted fraction of differently labelled pairs ranked correctly, per list and pooled."""
    return ranking.pair_accuracy(_load_scored_lists(spark, data_dir))


def intent_aware_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each list's precision@k averaged over the subtopics present in that list."""
    return diversity.intent_aware_precision(_load_scored_lists(spark, data_dir))


def alpha_dcg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-list alpha-DCG, halving a subtopic's gain each time it is repeated."""
    return diversity.alpha_dcg(_load_scored_lists(spark, data_dir))


def diversity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weighted mean intent-aware precision and alpha-DCG across all lists, per cutoff."""
    return diversity.diversity_summary(_load_scored_lists(spark, data_dir))


WEIGHTED_ROWS_SQL = """
weighted AS (SELECT *, if(isfinite(weight) AND weight >= 0, weight, 1) AS w FROM scored_lists),
predicted AS (
  SELECT * FROM weighted WHERE isfinite(prediction) AND prediction BETWEEN 0 AND 1 AND isfinite(label) AND label >= 0),
labelled AS (SELECT * FROM weighted WHERE isfinite(score) AND isfinite(label) AND label >= 0),
cutoffs(k) AS (VALUES (1), (4), (8), (20), (0))"""


def curve_sql(num_thresholds: int, weight_expr: str) -> str:
    return f"""{WEIGHTED_ROWS_SQL},
curve AS (
  SELECT step::INT AS step, threshold,
         coalesce(sum({weight_expr}) FILTER (label > 0 AND prediction >= threshold), 0) AS tp,
         coalesce(sum({weight_expr}) FILTER (label = 0 AND prediction >= threshold), 0) AS fp,
         tp / nullif(sum({weight_expr}) FILTER (label > 0), 0) AS tpr,
         fp / nullif(sum({weight_expr}) FILTER (label = 0), 0) AS fpr
  FROM (SELECT step, ({num_thresholds} - step) / {num_thresholds} AS threshold FROM range({num_thresholds} + 1) steps(step))
  LEFT JOIN predicted ON true GROUP BY step, threshold),
area AS (
  SELECT sum(strip) AS area FROM (
    SELECT (fpr - lag(fpr, 1, 0) OVER along) * (tpr + lag(tpr, 1, 0) OVER along) / 2 AS strip
    FROM curve WINDOW along AS (ORDER BY step)))"""


ROC_CURVE_SQL = f"""
WITH {curve_sql(100, "1")}
SELECT step, threshold, tp::BIGINT AS true_positives, fp::BIGINT AS false_positives,
       tpr AS true_positive_rate, fpr AS false_positive_rate FROM curve"""

EXACT_AND_TRAPEZOID_AUC_SQL = f"""
WITH {curve_sql(100, "1")},
ranked AS (
  SELECT label, rank() OVER (ORDER BY prediction) + (count(*) OVER (PARTITION BY prediction) - 1) / 2 AS middle_rank
  FROM predicted)
SELECT count(*) FILTER (label > 0) AS positives, count(*) FILTER (label = 0) AS negatives,
       (sum(middle_rank) FILTER (label > 0) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0)
         AS exact_auc,
       (SELECT area FROM area) AS trapezoid_auc
FROM ranked"""

LOG_LOSSES_SQL = f"""
WITH {WEIGHTED_ROWS_SQL}
SELECT 'logit' AS input_kind, count(*) AS row_count,
       avg(greatest(score, 0) - score * (label > 0)::INT + ln(1 + exp(-abs(score)))) AS log_loss FROM labelled
UNION ALL
SELECT 'probability', count(*), avg(-ln(if(label > 0, p, 1 - p)))
FROM (SELECT label, least(greatest(prediction, 1e-7), 1 - 1e-7) AS p FROM predicted)"""

GROUPED_AUC_SQL = f"""
WITH {WEIGHTED_ROWS_SQL},
lists AS (
  SELECT list_id, count(DISTINCT a.row_id) + count(DISTINCT b.row_id) AS row_count,
         avg(CASE WHEN a.score > b.score THEN 1 WHEN a.score = b.score THEN 0.5 ELSE 0 END) AS auc
  FROM labelled a JOIN labelled b USING (list_id) WHERE a.label > 0 AND b.label = 0 GROUP BY list_id)
SELECT *, sum(auc * row_count) OVER () / sum(row_count) OVER () AS grouped_auc FROM lists"""

LISTWISE_LOSS_SQL = f"""
WITH {WEIGHTED_ROWS_SQL},
shifted AS (SELECT list_id, label, score - max(score) OVER (PARTITION BY list_id) AS z FROM labelled),
terms AS (
  SELECT list_id, exp(label) / sum(exp(label)) OVER list * (z - ln(sum(exp(z)) OVER list)) AS term
  FROM shifted WINDOW list AS (PARTITION BY list_id))
SELECT list_id, count(*) AS row_count, -sum(term) AS loss, avg(-sum(term)) OVER () AS mean_loss
FROM terms GROUP BY list_id"""

PAIR_ACCURACY_SQL = f"""
WITH {WEIGHTED_ROWS_SQL},
lists AS (
  SELECT list_id, sum(if(a.label > b.label, a.w, 0)) AS pair_weight,
         sum(if(a.label > b.label AND a.score > b.score, a.w, 0)) AS correct
  FROM labelled a JOIN labelled b USING (list_id) GROUP BY list_id)
SELECT list_id, pair_weight, coalesce(correct / nullif(pair_weight, 0), 0) AS accuracy,
       coalesce(sum(correct) OVER () / nullif(sum(pair_weight) OVER (), 0), 0) AS pooled_accuracy FROM lists"""

LIST_MEASURES_SQL = f"""{WEIGHTED_ROWS_SQL},
graded AS (
  SELECT list_id, w, greatest(label, 0) AS grade, 2 ** grade - 1 AS gain, (label >= 1)::INT AS rel,
         row_number() OVER (PARTITION BY list_id ORDER BY label < 0, if(label < 0, 0, score) DESC, row_id) AS r,
         row_number() OVER (PARTITION BY list_id ORDER BY w * greatest(label, 0) DESC, row_id) AS ideal_r
  FROM weighted WHERE isfinite(score) AND isfinite(label)),
own AS (
  SELECT list_id, k, sum(w * gain) / nullif(sum(gain), 0) AS by_gain, sum(w * rel) / nullif(sum(rel), 0) AS by_rel,
         max(rel / r) FILTER (shown) AS reciprocal_rank, avg(rel) FILTER (shown) AS "precision",
         coalesce(sum(w * rel * found / r) FILTER (shown) / nullif(sum(w * rel) FILTER (shown), 0), 0)
           AS average_precision,
         sum(w * gain / log2(1 + r)) FILTER (shown) AS earned,
         coalesce(earned / nullif(sum(w * gain / log2(1 + ideal_r)) FILTER (k = 0 OR ideal_r <= k), 0), 0) AS ndcg
  FROM (SELECT *, k = 0 OR r <= k AS shown, sum(rel) OVER (PARTITION BY list_id, k ORDER BY r) AS found
        FROM graded, cutoffs)
  GROUP BY list_id, k),
measures AS (
  SELECT *, coalesce(by_gain, avg(by_gain) OVER (PARTITION BY k), 0) AS list_weight,
         coalesce(by_rel, avg(by_rel) OVER (PARTITION BY k), 0) AS relevance_weight,
         coalesce(earned / nullif(list_weight, 0), 0) AS dcg
  FROM own)"""

LIST_RELEVANCE_SQL = f"""
WITH {LIST_MEASURES_SQL} SELECT list_id, k, reciprocal_rank, "precision", average_precision FROM measures"""

LIST_DCG_SQL = (
    f"WITH {LIST_MEASURES_SQL} SELECT list_id, k, list_weight, dcg, ndcg FROM measures"
)

RANKING_SUMMARY_SQL = f"""
WITH {LIST_MEASURES_SQL}
SELECT k, coalesce(sum(list_weight * ndcg) / nullif(sum(list_weight), 0), 0) AS ndcg,
       coalesce(sum(relevance_weight * reciprocal_rank) / nullif(sum(relevance_weight), 0), 0) AS mrr,
       coalesce(sum(relevance_weight * "precision") / nullif(sum(relevance_weight), 0), 0) AS "precision",
       coalesce(sum(relevance_weight * average_precision) / nullif(sum(relevance_weight), 0), 0) AS map,
       coalesce(sum(list_weight * dcg) / nullif(sum(list_weight), 0), 0) AS dcg
FROM cutoffs LEFT JOIN measures USING (k) GROUP BY k"""

RANKING_QUALITY_SQL = f'SELECT k, ndcg, mrr, "precision" FROM ({RANKING_SUMMARY_SQL})'

MEAN_PRECISION_AND_DCG_SQL = f"SELECT k, map, dcg FROM ({RANKING_SUMMARY_SQL})"

RELEVANCE_POSITION_SQL = f"""
WITH {LIST_MEASURES_SQL},
lists AS (SELECT list_id, sum(grade * w) AS relevance_mass, sum(r * grade * w) AS moment FROM graded GROUP BY list_id)
SELECT list_id, relevance_mass, coalesce(moment / nullif(relevance_mass, 0), 0) AS list_position,
       coalesce(sum(moment) OVER () / nullif(sum(relevance_mass) OVER (), 0), 0) AS pooled_position FROM lists"""

SUBTOPIC_ENTRIES_SQL = f"""{WEIGHTED_ROWS_SQL},
ranked AS (
  SELECT list_id, w, list_transform(subtopics, lambda x: if(isfinite(x) AND x >= 0, x, 0)) AS topics,
         row_number() OVER (PARTITION BY list_id ORDER BY padding, if(padding, 0, score) DESC, row_id) AS r
  FROM (SELECT *, coalesce(len(list_filter(subtopics, lambda x: isfinite(x) AND x >= 0)), 0) = 0 AS padding
        FROM weighted WHERE isfinite(score))),
entries AS (SELECT list_id, w, r, unnest(topics) AS entry, generate_subscripts(topics, 1) AS topic FROM ranked),
lists AS (
  SELECT list_id, count(*) AS n, avg(w) FILTER (list_max(topics) >= 1) AS own_weight FROM ranked GROUP BY list_id)"""

INTENT_AWARE_PRECISION_SQL = f"""
WITH {SUBTOPIC_ENTRIES_SQL}
SELECT list_id, k, (count(DISTINCT topic) FILTER (entry >= 1))::INT AS subtopic_count,
       coalesce(count(*) FILTER (entry >= 1 AND (k = 0 OR r <= k))
                / nullif(if(k = 0, n, least(k, n)) * subtopic_count, 0), 0) AS precision_ia
FROM lists LEFT JOIN entries USING (list_id), cutoffs GROUP BY list_id, k, n"""

ALPHA_DCG_SQL = f"""
WITH {SUBTOPIC_ENTRIES_SQL},
gains AS (
  SELECT list_id, r, w * entry * 0.5 ** coalesce(sum(entry) OVER earlier, 0) / log2(1 + r) AS gain FROM entries
  WINDOW earlier AS (PARTITION BY list_id, topic ORDER BY r ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
weights AS (SELECT list_id, coalesce(own_weight, avg(own_weight) OVER (), 0) AS list_weight FROM lists)
SELECT list_id, k, list_weight,
       coalesce(sum(gain) FILTER (k = 0 OR r <= k) / nullif(list_weight, 0), 0) AS alpha_dcg
FROM weights LEFT JOIN gains USING (list_id), cutoffs GROUP BY list_id, k, list_weight"""

MEAN_DIVERSITY_SQL = f"""
SELECT k, coalesce(sum(list_weight * precision_ia) / nullif(sum(list_weight), 0), 0) AS precision_ia,
       coalesce(sum(list_weight * alpha_dcg) / nullif(sum(list_weight), 0), 0) AS alpha_dcg
FROM ({ALPHA_DCG_SQL}) JOIN ({INTENT_AWARE_PRECISION_SQL}) USING (list_id, k) GROUP BY k"""
