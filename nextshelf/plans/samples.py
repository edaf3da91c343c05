"""Training samples from impressions: record files, padding, splits and batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nextshelf.functions.days import utc_day
from nextshelf.jobs.configured import CROSSED_RANKER
from nextshelf.jobs.sample_files import run_sample_export
from nextshelf.metrics.binary import has_label
from nextshelf.operators import samples
from nextshelf.operators.lists import pad_lists_circularly
from nextshelf.operators.slots import select_slots
from nextshelf.plans import inputs
from nextshelf.runtime import create_scratch_dir
from nextshelf.sources.dated import DAY
from nextshelf.sources.tables import ScratchDatabase, load


def pointwise_sample_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export click samples to record files and read them back."""
    impressions = ScratchDatabase(spark, data_dir).attach("impressions")
    return run_sample_export(spark, impressions, create_scratch_dir(spark, "samples"))


def listwise_sample_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one listwise sample per clicked page view to record files and read them back."""
    impressions = ScratchDatabase(spark, data_dir).attach("impressions")
    return run_sample_export(
        spark, impressions, create_scratch_dir(spark, "lists"), listwise=True
    )


def list_candidate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per candidate in each clicked page view, with its position and the list's user and history."""
    return samples.build_list_entries(
        samples.get_page_view_rows(load(spark, data_dir, "impressions")).distinct()
    )


def padded_slot_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map sample columns to feature slots, truncating or padding the history to ten entries and adding a mask."""
    click_samples = samples.build_click_samples(load(spark, data_dir, "impressions"))
    return select_slots(
        click_samples, CROSSED_RANKER.features(), "impression_id", "label"
    )


def circular_list_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each list's padding by cycling through its labelled entries, in both original and shuffled order."""
    return pad_lists_circularly(load(spark, data_dir, "scored_lists"), has_label())


def train_eval_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each impression's day and split, assigning 30% of the last day to evaluation and the rest to training."""
    impression_days = load(spark, data_dir, "impressions").select(
        "impression_id", utc_day("shown_at").alias(DAY)
    )
    return samples.split_last_day(impression_days, DAY, "impression_id").distinct()


def training_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each sample a position in the training batches, using four shards and two epochs."""
    sample_ids = (
        samples.label_impressions(load(spark, data_dir, "impressions"))
        .select("impression_id")
        .distinct()
    )
    return samples.build_training_batches(
        sample_ids, "impression_id", shards=4, epochs=2
    )


CLICK_SAMPLES_SQL = f"""
WITH {inputs.SAMPLES_SQL}
SELECT impression_id, label, user_id, age, gender, device, item_id, clicks AS click_history FROM samples"""

PAGE_VIEW_LISTS_SQL = f"""
WITH {inputs.SAMPLES_SQL},
placed AS (
  SELECT *, row_number() OVER (PARTITION BY pv_id ORDER BY pos NULLS LAST, impression_id) AS place
  FROM samples WHERE pv_id IS NOT NULL),
lists AS (
  SELECT pv_id, list(item_id ORDER BY place) AS item_ids, list(relevance ORDER BY place) AS relevances
  FROM placed GROUP BY pv_id HAVING max(relevance) > 0)
SELECT pv_id, user_id, age, gender, device, clicks AS click_history, item_ids, relevances
FROM placed JOIN lists USING (pv_id) WHERE place = 1"""

LIST_CANDIDATES_SQL = f"""
WITH {inputs.SAMPLES_SQL}
SELECT pv_id, first(COLUMNS(['user_id', 'age', 'gender', 'device', 'click_history'])) OVER page,
       (row_number() OVER page - 1)::INT AS place, item_id, relevance
FROM samples WHERE pv_id IS NOT NULL
WINDOW page AS (PARTITION BY pv_id ORDER BY pos NULLS LAST, impression_id)
QUALIFY max(relevance) OVER (PARTITION BY pv_id) > 0"""

PADDED_SAMPLES_SQL = f"""
WITH {inputs.SAMPLES_SQL}
SELECT impression_id, label, user_id AS uid, age, gender, device, item_id,
       list_transform(range(1, 11), lambda i: coalesce(clicks[i], '0')) AS history,
       list_transform(range(1, 11), lambda i: i <= len(clicks)) AS history_mask
FROM samples"""
