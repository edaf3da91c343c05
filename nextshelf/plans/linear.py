"""Logistic regression and factorization machines on sparse sample lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextshelf.jobs import linear
from nextshelf.models.linear_training import SGDTrainer, cosine_factors, fit_full_batch
from nextshelf.runtime import materialize, create_scratch_dir, repartition_scan
from nextshelf.sources.sparse_lines import parse_lines
from nextshelf.sources.tables import ScratchDatabase, load


def sparse_line_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line into a typed sample, flagging blank and malformed lines."""
    return parse_lines(
        repartition_scan(load(spark, data_dir, "sparse_lines"), "line_id"),
        linear.is_labelled(),
    ).drop("line_set")


def lr_train_predict_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a logistic regression on the 'train' split and predict each line's click probability."""
    lines = ScratchDatabase(spark, data_dir).attach("sparse_lines")
    model_path = create_scratch_dir(spark, "model")
    return linear.run_logistic_regression(
        spark, lines, model_path, rate=0.05, l1=0.01, l2=0.01, passes=3
    )


def fm_train_predict_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a rank-4 factorization machine on the 'train' split and predict each line's click probability."""
    lines = ScratchDatabase(spark, data_dir).attach("sparse_lines")
    model_path = create_scratch_dir(spark, "model")
    return linear.run_factorization_machine(
        spark, lines, model_path, factor_count=4, rate=0.05, passes=5
    )


def linear_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare 'eval' AUC and log loss with zero and four factors to measure the effect of feature interactions."""
    samples = materialize(
        linear.lines_to_samples(load(spark, data_dir, "sparse_lines"))
    )
    train_df, eval_df = (
        samples.filter(F.col("line_set") == split) for split in ("train", "eval")
    )

    def train_and_evaluate(factor_count: int) -> DataFrame:
        model = SGDTrainer(factor_count, rate=0.05, passes=5).fit(train_df)
        return linear.evaluate_holdout(model, eval_df).select(
            F.lit(factor_count).alias("factor_count"), "*"
        )

    return train_and_evaluate(0).union(train_and_evaluate(4))


def lr_gradient_descent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logistic regression weights after ten full-batch steps. Results are reproducible across clusters."""
    samples = linear.lines_to_samples(load(spark, data_dir, "sparse_lines"), "train")
    return fit_full_batch(
        samples, steps=10, rate=0.05, l1=0.01, l2=0.01
    ).table.frame.drop("factors")


def fm_gradient_descent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return factorization machine parameters after five full-batch steps from a deterministic initialization."""
    samples = linear.lines_to_samples(load(spark, data_dir, "sparse_lines"), "train")
    return fit_full_batch(
        samples, steps=5, rate=0.05, factors=cosine_factors(4, 0.1)
    ).table.frame


_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

LINE_FEATURES_SQL = rf"""
words AS (
  SELECT line_id, word, position, position = 1 AND line_set <> 'predict' AS is_label,
         try_cast(if(is_label, word, split_part(word, ':', 2)) AS DOUBLE) AS x,
         coalesce(isfinite(x) AND if(is_label, regexp_full_match(word, '{_NUMBER_PATTERN}'),
                                     regexp_full_match(word, '[^:]+:{_NUMBER_PATTERN}')), false) AS valid
  FROM (SELECT line_id, line_set, unnest(pieces) AS word, generate_subscripts(pieces, 1) AS position
        FROM (SELECT *, regexp_extract_all(line, '[^ \t\n\v\f\r]+') AS pieces FROM sparse_lines))),
judged AS (
  SELECT line_id, line_set, max(x) FILTER (is_label) AS label,
         CASE WHEN count(word) = 0 THEN 'blank' WHEN bool_and(valid) THEN 'ok' ELSE 'malformed' END AS status
  FROM sparse_lines LEFT JOIN words USING (line_id) GROUP BY line_id, line_set),
kept AS (SELECT * FROM judged WHERE status = 'ok'),
features AS (
  SELECT line_id, split_part(word, ':', 1) AS feature, arg_max(x, position) AS x
  FROM words JOIN kept USING (line_id) WHERE NOT is_label GROUP BY line_id, feature),
trained_names AS (
  SELECT feature, list_sum(list_transform(range(1, length(feature) + 1), lambda i: unicode(feature[i]))) AS s
  FROM (SELECT DISTINCT feature FROM features JOIN kept USING (line_id) WHERE line_set = 'train'))"""

PARSED_LINES_SQL = f"""
WITH {LINE_FEATURES_SQL},
gathered AS (
  SELECT line_id, list(feature ORDER BY feature) AS names, list(x ORDER BY feature) AS xs
  FROM features GROUP BY line_id)
SELECT line_id, status, if(status = 'ok', label, NULL) AS label,
       if(status = 'ok', coalesce(names, []), NULL) AS feature_names,
       if(status = 'ok', coalesce(xs, []), NULL) AS feature_values
FROM judged LEFT JOIN gathered USING (line_id)"""

_TRAINING_ENTRIES_SQL = f"""{LINE_FEATURES_SQL},
entries AS MATERIALIZED (
  SELECT line_id, feature, x, (label > 0)::INT AS y
  FROM (SELECT * FROM features UNION ALL SELECT line_id, ':bias', 1 FROM kept) JOIN kept USING (line_id)
  WHERE line_set = 'train')"""

_LOGISTIC_STEP_SQL = """
model{after} AS MATERIALIZED (
  SELECT feature,
         w - 0.05 * sum((1 / (1 + exp(-z)) - y) * x + 0.01 * if(abs(w) > 1e-6, sign(w), 0) + 0.01 * w)
                  / (SELECT count(DISTINCT line_id) FROM entries) AS w
  FROM (SELECT *, sum(w * x) OVER (PARTITION BY line_id) AS z FROM entries JOIN model{before} USING (feature)) scored
  GROUP BY feature, scored.w)"""

LOGISTIC_WEIGHTS_SQL = f"""
WITH {_TRAINING_ENTRIES_SQL}, model0 AS (SELECT DISTINCT feature, 0::DOUBLE AS w FROM entries),
{",".join(_LOGISTIC_STEP_SQL.format(before=step, after=step + 1) for step in range(10))}
SELECT feature, w AS weight FROM model10"""

_FM_STEP_SQL = """
pulls{after} AS (
  SELECT *, if(f = 0, 1, sum(p * x) OVER (PARTITION BY line_id, f) - p * x) * x AS pull
  FROM entries JOIN model{before} USING (feature)),
model{after} AS MATERIALIZED (
  SELECT feature, f,
         p - 0.05 * sum((1 / (1 + exp(-z)) - y) * pull) / (SELECT count(DISTINCT line_id) FROM entries) AS p
  FROM (SELECT *, sum(p * pull * if(f = 0, 1, 0.5)) OVER (PARTITION BY line_id) AS z FROM pulls{after}) scored
  GROUP BY feature, f, scored.p)"""

FM_PARAMETERS_SQL = f"""
WITH {_TRAINING_ENTRIES_SQL},
model0 AS (
  SELECT feature, f, if(f = 0, 0, cos(f * s) / 10) AS p FROM trained_names, range(5) parts(f)
  UNION ALL SELECT ':bias', 0, 0),
{",".join(_FM_STEP_SQL.format(before=step, after=step + 1) for step in range(5))}
SELECT feature, max(p) FILTER (f = 0) AS weight, coalesce(list(p ORDER BY f) FILTER (f > 0), []) AS factors
FROM model5 GROUP BY feature"""
