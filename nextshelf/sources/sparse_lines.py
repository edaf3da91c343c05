"""Parse sparse samples of the form ``label name:value name:value ...`` for linear and factorization models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nextshelf.functions.columns import deduplicate_keep_last, alias_columns
from nextshelf.functions.numeric import all_finite, is_finite

# Validate the format first, because Spark's cast also accepts "NaN", "2d" and hexadecimal numbers.
# Possessive quantifiers prevent backtracking, which keeps matching linear in the line length.
_NUMBER_PATTERN = (
    r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+(?:\s++|\z)"
)
_FEATURES_PATTERN = rf"(?:[^\s:]++:{_NUMBER_PATTERN})*+\z"


def parse_lines(lines_df: DataFrame, has_label: Column | bool = True) -> DataFrame:
    """Replace the ``line`` column with the parsed ``status``, ``label``, ``feature_names`` and ``feature_values``.

    The status is 'ok', 'blank' or 'malformed'; the other three columns are null unless it is 'ok'.
    Features are sorted and deduplicated by name, keeping the last value. ``has_label`` indicates
    whether a line starts with a label.
    """
    passthrough_columns = [name for name in lines_df.columns if name != "line"]
    has_label = F.coalesce(F.lit(has_label), F.lit(True))
    line = F.coalesce("line", F.lit(""))
    parsed_columns = alias_columns(
        _blank=line.rlike(r"\A\s*+\z"),
        _fits=F.when(
            has_label, line.rlike(rf"\A\s*+{_NUMBER_PATTERN}{_FEATURES_PATTERN}")
        ).otherwise(line.rlike(rf"\A\s*+{_FEATURES_PATTERN}")),
        _label=F.when(has_label, F.regexp_extract(line, r"\S++", 0).try_cast("double")),
        _names=F.regexp_extract_all(line, F.lit(r"(?:\A|\s)([^\s:]++):")),
        _values=F.regexp_extract_all(line, F.lit(r":(\S++)")).try_cast("array<double>"),
    )
    # Unpack through a generator to block predicate pushdown, which would parse each line a second time.
    parsed_df = lines_df.select(
        *passthrough_columns, F.inline(F.array(F.struct(*parsed_columns)))
    )

    is_well_formed = (
        F.col("_fits") & is_finite(F.zeroifnull("_label")) & all_finite("_values")
    )
    status = (
        F.when(F.col("_blank"), "blank")
        .when(is_well_formed, "ok")
        .otherwise("malformed")
    )
    entries = F.sort_array(
        F.arrays_zip("_names", F.sequence(F.lit(1), F.size("_names")), "_values")
    )
    is_valid = F.col("status") == "ok"
    return (
        parsed_df.withColumns(
            {"status": status, "_entries": F.slice(entries, 1, F.size("_names"))}
        )
        .withColumn("_entries", deduplicate_keep_last("_entries", "_names"))
        .select(
            *passthrough_columns,
            "status",
            F.when(is_valid, F.col("_label")).alias("label"),
            F.when(is_valid, F.col("_entries._names")).alias("feature_names"),
            F.when(is_valid, F.col("_entries._values")).alias("feature_values"),
        )
    )


def parse_valid_samples(
    lines_df: DataFrame, has_label: Column | bool = True
) -> DataFrame:
    return (
        parse_lines(lines_df, has_label).filter(F.col("status") == "ok").drop("status")
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into a ``line`` column, with a ``line_id`` that preserves line order within each split."""
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"), F.col("value").alias("line")
    )
