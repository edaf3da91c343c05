"""Declarative feature specs for ranker inputs, with the projections and encodings derived from them."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from nextshelf.functions import arrow, encoders
from nextshelf.functions.columns import alias_columns
from nextshelf.functions.draws import shuffle_key, uniform_vector
from nextshelf.operators.blocks import map_with_lookup
from nextshelf.operators.skew import lookup_join
from nextshelf.runtime import MeasuredFrame, measure

# Supported slot dtypes, mapped to their Spark type and sequence padding value.
TYPES = {
    "string": (StringType(), "0"),
    "int32": (IntegerType(), 0),
    "int64": (LongType(), 0),
    "float32": (FloatType(), 0.0),
    "float64": (DoubleType(), 0.0),
}
ENCODERS = ("hash", "identity", "bucketize", "vocabulary", "numeric")
# Initialize embeddings with small values so that rare IDs add little noise.
INIT_BOUND = 0.05

ColumnReader = Callable[[str], Column]


@dataclass(frozen=True)
class Slot:
    """An input feature, read from ``column`` (defaults to ``name``) and encoded with ``encoder``.

    Supported encoders:

    - hash: hashes the value into ``buckets`` buckets.
    - identity: passes through IDs below ``buckets`` and maps other values to ``default``.
    - bucketize: bins the value by ``boundaries``.
    - vocabulary: assigns each distinct value its own embedding.
    - numeric: uses the value, or the SQL ``formula`` over the column, without an embedding.

    A ``sequence`` is an array truncated to its first ``length`` elements. A ``fixed`` sequence is
    positional: it is zero-padded to ``length``, nulls and NaNs become zero, and each position has
    its own buckets. ``shares`` names another slot whose encoder and embedding table are reused.
    """

    name: str
    dtype: str = "string"
    encoder: str = "hash"
    column: str | None = None
    buckets: int | None = None
    boundaries: tuple[float, ...] = ()
    default: int = 0
    formula: str | None = None
    dimension: int | None = None
    sequence: bool = False
    length: int | None = None
    shares: str | None = None
    fixed: bool = False

    def __post_init__(self):
        object.__setattr__(self, "boundaries", tuple(self.boundaries))
        if self.dtype not in TYPES:
            raise ValueError(
                f"slot {self.name!r} has the unknown type {self.dtype!r}; choose from {list(TYPES)}"
            )
        if self.encoder not in ENCODERS:
            raise ValueError(
                f"slot {self.name!r} has the unknown encoder {self.encoder!r}; choose from {ENCODERS}"
            )
        required = {
            "hash": "buckets",
            "identity": "buckets",
            "bucketize": "boundaries",
            "vocabulary": "dimension",
        }
        if (
            self.shares is None
            and self.encoder in required
            and not getattr(self, required[self.encoder])
        ):
            raise ValueError(
                f"slot {self.name!r} needs {required[self.encoder]} for its {self.encoder} encoder"
            )
        if self.length is not None and (not self.sequence or self.length < 1):
            raise ValueError(
                f"slot {self.name!r} can have a length only as a sequence, and of at least 1"
            )
        if self.fixed and (
            not self.length
            or self.shares
            or self.dtype == "string"
            or self.encoder == "vocabulary"
        ):
            raise ValueError(
                f"slot {self.name!r} can be fixed only as numbers with a length and no shared table"
            )
        if (
            self.dtype == "string"
            and self.encoder in ("identity", "bucketize")
            and not self.shares
        ):
            raise ValueError(
                f"slot {self.name!r} needs a numeric type for its {self.encoder} encoder"
            )

    @property
    def source(self) -> str:
        return self.column or self.name

    @property
    def data_type(self) -> DataType:
        element_type = TYPES[self.dtype][0]
        return ArrayType(element_type) if self.sequence else element_type

    @property
    def width(self) -> int:
        """The number of dimensions this slot contributes to the feature vector."""
        if self.encoder == "numeric":
            return self.length if self.fixed else 1
        return self.dimension or encoders.default_dimension(self.bucket_count)

    @property
    def bucket_count(self) -> int:
        return len(self.boundaries) + 1 if self.encoder == "bucketize" else self.buckets

    def typed(self, get_column: ColumnReader = F.col) -> Column:
        value = get_column(self.source).cast(self.data_type)
        if self.fixed:
            return encoders.to_fixed_length(value, self.length)
        return encoders.non_null_entries(value, self.length) if self.sequence else value

    def entries(self) -> Column:
        """Return the sequence elements to encode. Nulls are dropped unless the encoder has a default for them."""
        if self.encoder != "identity" or self.fixed:
            return self.typed()
        values = F.coalesce(F.col(self.source).cast(self.data_type), F.array())
        return F.slice(values, 1, self.length) if self.length else values

    def raw(self, get_column: ColumnReader = F.col) -> Column:
        """Return the raw value for feature crosses. Bucketized slots treat missing values as 0, as in binning."""
        return (
            encoders.or_zero(self.typed(get_column))
            if self.encoder == "bucketize"
            else self.typed(get_column)
        )

    def number(self) -> Column:
        """Return the value of a numeric slot, filling missing values with 0."""
        value = F.expr(self.formula) if self.formula else self.typed()
        return F.nanvl(F.zeroifnull(value.cast("double")), F.lit(0.0))

    def bucket(self, value: Column) -> Column:
        if self.encoder == "hash":
            return encoders.cross_bucket([value], self.buckets)
        if self.encoder == "identity":
            return encoders.identity_bucket(value, self.buckets, self.default)
        return (
            encoders.bucketize(value, self.boundaries)
            if self.encoder == "bucketize"
            else value
        )

    def key(self, value: Column | None = None) -> Column:
        """Return the embedding lookup key for ``value``, which defaults to the slot's own value."""
        return row_key(self.name, self.bucket(self.typed() if value is None else value))


@dataclass(frozen=True)
class FeatureCross:
    """A feature cross that hashes the raw values of several slots into ``buckets`` buckets."""

    members: tuple[str, ...]
    buckets: int = 100
    dimension: int | None = None

    def __post_init__(self):
        object.__setattr__(self, "members", tuple(self.members))
        if len(set(self.members)) < 2:
            raise ValueError(
                f"a cross needs at least two different slots, not {self.members}"
            )

    @property
    def name(self) -> str:
        return "_".join(self.members)

    @property
    def width(self) -> int:
        return self.dimension or encoders.default_dimension(self.buckets)


@dataclass(frozen=True)
class FeatureSpec:
    slots: tuple[Slot, ...]
    crosses: tuple[FeatureCross, ...] = ()

    def __post_init__(self):
        if not self.slots:
            raise ValueError("the slot list is empty")
        name_counts = Counter(feature.name for feature in (*self.slots, *self.crosses))
        if duplicates := [name for name, count in name_counts.items() if count > 1]:
            raise ValueError(f"repeated slots: {duplicates}")
        for name in [slot.shares for slot in self.slots if slot.shares]:
            if self[name].shares or self[name].encoder == "numeric":
                raise ValueError(
                    f"slot {name!r} has no embedding table of its own to share"
                )
        if crossed_sequences := [
            name
            for cross in self.crosses
            for name in cross.members
            if self[name].sequence
        ]:
            raise ValueError(f"sequences cannot be crossed: {crossed_sequences}")

    def __getitem__(self, name: str) -> Slot:
        for slot in self.slots:
            if slot.name == name:
                return slot
        raise ValueError(
            f"unknown slot {name!r}; choose from {[slot.name for slot in self.slots]}"
        )

    def choose(self, names: Sequence[str]) -> FeatureSpec:
        """Return a spec with the named slots, in the given order, and the crosses that use only those slots."""
        crosses = tuple(
            cross for cross in self.crosses if set(cross.members) <= set(names)
        )
        return FeatureSpec(tuple(self[name] for name in names), crosses)

    def overridden(self, overrides: Mapping[str, Mapping[str, Any]]) -> FeatureSpec:
        """Return a copy with per-slot overrides. ``{"history": {"length": 10}}`` changes only that setting."""
        updated_slots = {
            name: replace(self[name], **settings)
            for name, settings in overrides.items()
        }
        return replace(
            self, slots=tuple(updated_slots.get(slot.name, slot) for slot in self.slots)
        )

    def schema(self) -> StructType:
        """Return the schema of the input columns read by the slots."""
        column_types = {slot.source: slot.data_type for slot in self.slots}
        return StructType(
            [StructField(name, data_type) for name, data_type in column_types.items()]
        )

    def table_of(self, slot: Slot) -> Slot:
        return self[slot.shares] if slot.shares else slot

    def table_widths(self) -> dict[str, int]:
        embedding_slots = [
            slot for slot in self.slots if not slot.shares and slot.encoder != "numeric"
        ]
        return {
            feature.name: feature.width for feature in (*embedding_slots, *self.crosses)
        }

    def width_of(self, feature: Slot | FeatureCross) -> int:
        return (
            feature.width
            if isinstance(feature, FeatureCross)
            else self.table_of(feature).width
        )

    def key_of(
        self, feature: Slot | FeatureCross, get_column: ColumnReader = F.col
    ) -> Column:
        """Return the embedding lookup key for a slot or cross, or an array of keys for a sequence.

        ``get_column`` resolves scalar inputs by column name. Override it to read values that are not
        top-level columns, such as array elements.
        """
        if isinstance(feature, FeatureCross):
            member_values = [self[name].raw(get_column) for name in feature.members]
            return row_key(
                feature.name, encoders.cross_bucket(member_values, feature.buckets)
            )
        embedding_slot = self.table_of(feature)
        if not feature.sequence:
            return embedding_slot.key(feature.typed(get_column))
        if feature.fixed:
            return F.transform(
                self.buckets_of(feature),
                lambda x, i: row_key(feature.name, i * feature.bucket_count + x),
            )
        return F.transform(feature.entries(), lambda entry: embedding_slot.key(entry))

    def buckets_of(self, slot: Slot) -> Column:
        """Return the bucket of each element in a sequence."""
        return F.transform(
            slot.entries(), lambda entry: self.table_of(slot).bucket(entry)
        )

    def to_dict(self) -> dict[str, Any]:
        return asdict(self)

    @classmethod
    def from_dict(cls, settings: Mapping[str, Any]) -> FeatureSpec:
        slots = tuple(Slot(**slot) for slot in settings["slots"])
        return cls(
            slots, tuple(FeatureCross(**cross) for cross in settings.get("crosses", ()))
        )


def row_key(table_name: str, bucket: Column) -> Column:
    return F.concat(F.lit(f"{table_name}:"), bucket.cast("string"))


def embedding_seed(key: Column | str, seed: int) -> Column:
    """Derive an embedding's initialization seed from its key, so untrained tables never need to be stored."""
    return shuffle_key("embedding", seed, key)


def initial_embedding(seed_col: str, width: int) -> Column:
    return uniform_vector(width, INIT_BOUND, seed_col)


def select_slots(df: DataFrame, spec: FeatureSpec, *passthrough_cols: str) -> DataFrame:
    """Select ``passthrough_cols`` and every slot, cast to its type and aliased to its name.

    Sequences are padded to their configured length, or to the longest in ``df`` if none is set,
    and get a ``<name>_mask`` padding mask column.
    """
    columns = []
    for slot in spec.slots:
        value = slot.typed()
        if not slot.sequence:
            columns.append(value.alias(slot.name))
            continue
        length = slot.length or df.agg(F.max(F.size(value))).first()[0] or 0
        element_type, pad_value = TYPES[slot.dtype]
        columns.append(
            encoders.pad_sequence(
                value, length, F.lit(pad_value).cast(element_type)
            ).alias(slot.name)
        )
        columns.append(encoders.padding_mask(value, length).alias(f"{slot.name}_mask"))
    return df.select(*passthrough_cols, *columns)


def encode_features(
    df: DataFrame,
    spec: FeatureSpec,
    *passthrough_cols: str,
    parameters: DataFrame | None = None,
    seed: int = 0,
    precision: str = "float",
) -> DataFrame:
    """Concatenate the encoded slots, followed by the crosses, into a ``features`` vector.

    If ``parameters`` (a trained table of ``key`` and ``values``) is given, embeddings are looked up
    there and unseen keys map to zero vectors. Otherwise, seeded initial embeddings are used.
    Sequence embeddings are mean-pooled, and empty sequences yield zeros. Numeric sequences must
    be fixed so that their width is known.
    """
    trained_table = (
        None if parameters is None else measure(parameters.select("key", "values"))
    )
    segments, pooled_widths = {}, {}
    for i, feature in enumerate([*spec.slots, *spec.crosses]):
        key_col = f"_key{i}"
        segment_col = f"_segment{i}"
        is_sequence = isinstance(feature, Slot) and feature.sequence
        if isinstance(feature, Slot) and feature.encoder == "numeric":
            if is_sequence and not feature.fixed:
                raise ValueError(
                    f"the numeric sequence {feature.name!r} cannot be encoded unless it is fixed"
                )
            segments[segment_col] = (
                feature.typed() if feature.fixed else F.array(feature.number())
            )
        elif is_sequence:
            segments[segment_col], pooled_widths[segment_col] = spec.key_of(
                feature
            ), spec.width_of(feature)
        elif trained_table is None:
            df = df.withColumn(key_col, embedding_seed(spec.key_of(feature), seed))
            segments[segment_col] = initial_embedding(key_col, spec.width_of(feature))
        else:
            lookup_table = trained_table.renamed(
                {"key": key_col, "values": segment_col}
            )
            df = lookup_join(
                df.withColumn(key_col, spec.key_of(feature)),
                lookup_table,
                [key_col],
                "left",
            )
            segments[segment_col] = F.coalesce(
                segment_col, F.array_repeat(F.lit(0.0), spec.width_of(feature))
            )
    df = df.select(*passthrough_cols, *alias_columns(**segments))
    if pooled_widths:
        df = _mean_pool_embeddings(
            df,
            pooled_widths,
            trained_table or _build_initial_embeddings(df, pooled_widths, seed),
        )
    return df.select(
        *passthrough_cols,
        F.concat(*segments).cast(f"array<{precision}>").alias("features"),
    )


def _build_initial_embeddings(
    df: DataFrame, widths: Mapping[str, int], seed: int
) -> DataFrame:
    """Initialize an embedding per distinct key in the ``widths`` columns. Narrower embeddings use a prefix of it."""
    keys_df = (
        df.select(F.explode(F.concat(*widths)).alias("key"))
        .distinct()
        .withColumn("source", embedding_seed("key", seed))
    )
    return keys_df.select(
        "key", initial_embedding("source", max(widths.values())).alias("values")
    )


def _mean_pool_embeddings(
    df: DataFrame, widths: Mapping[str, int], embeddings: DataFrame | MeasuredFrame
) -> DataFrame:
    """Replace each key array column named in ``widths`` with the mean of its embeddings."""

    def pool_batch(batch: pa.Table, lookup_table: pa.Table) -> pa.Table:
        lengths, values = arrow.unnest(lookup_table["values"])
        offsets, values = arrow.offsets(lengths), np.append(
            arrow.numbers(values), np.zeros(max(widths.values()))
        )
        for name, width in widths.items():
            counts, keys = arrow.unnest(batch[name])
            starts, row_indices = offsets[
                arrow.lookup_indices(keys, lookup_table["key"])
            ], arrow.parent_indices(counts)
            sums = np.stack(
                [
                    np.bincount(row_indices, values[starts + dim], len(counts))
                    for dim in range(width)
                ],
                axis=1,
            )
            means = arrow.from_matrix(sums / np.maximum(counts, 1)[:, None])
            batch = batch.drop_columns(name).append_column(name, means)
        return batch

    fields = [StructField(name, ArrayType(DoubleType())) for name in widths]
    return map_with_lookup(
        df,
        F.concat(*widths),
        embeddings,
        pool_batch,
        StructType([*df.drop(*widths).schema, *fields]),
    )
