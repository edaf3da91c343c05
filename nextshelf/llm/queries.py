"""Predefined report queries over the ``documents`` and ``embeddings`` tables of a data directory.

Each query applies one operator to the full table and summarises its output as counts and digests,
so that two runs, or two implementations, can be compared row by row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from nextshelf import files
from nextshelf.functions.columns import alias_columns
from nextshelf.llm import chat
from nextshelf.llm.byte_bpe import ByteBpe
from nextshelf.llm.expressions import or_empty, expand_struct
from nextshelf.llm.fingerprints import compare_versions, fingerprint
from nextshelf.llm.jaccard_join import cluster_near_duplicates
from nextshelf.llm.language import LanguageIdentifier
from nextshelf.llm.packing import chunk_documents, pack_pieces
from nextshelf.llm.periodic_runs import find_runs
from nextshelf.llm.quality import WORD, assess_quality
from nextshelf.llm.repeats import remove_byte_spans, find_repeats
from nextshelf.llm.secret_scan import RULE_KINDS, SecretScanner
from nextshelf.llm.sliced_search import BitSlicedIndex
from nextshelf.llm.token_files import read_token_files, write_token_files
from nextshelf.llm.tokenizing import DocumentEncoder, resolve_tokenizer_path
from nextshelf.llm.vector_codes import ProductQuantiser
from nextshelf.operators.skew import lookup_join
from nextshelf.runtime import cores, create_scratch_dir
from nextshelf.sources.tables import load, get_table_path

_SPLIT_BYTES = 2**22


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the documents. Per-row work is expensive, so repartition a table too small for one split per core."""
    docs = load(spark, data_dir, "documents")
    is_small = (
        files.total_bytes(spark, get_table_path(data_dir, "documents"))
        < cores(spark) * _SPLIT_BYTES
    )
    return docs.repartition(cores(spark)) if is_small else docs


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by repeated 200-byte substrings, and hash the remaining bytes."""
    text_bytes = or_empty("text").cast("binary")
    n_removed = F.aggregate(
        "repeats",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )
    return find_repeats(load_documents(spark, data_dir)).select(
        "doc_id",
        F.length(text_bytes).cast("long").alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("repeats").cast("long").alias("n_spans"),
        F.sha2(remove_byte_spans(text_bytes, F.col("repeats")), 256).alias(
            "kept_sha256"
        ),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word statistics, the lines removed by the quality rules, and whether it is kept."""
    return assess_quality(
        load_documents(spark, data_dir).select("doc_id", "text")
    ).drop("text", "clean_text")


WORD_STATISTICS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(coalesce(text, ''), chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]'))
               AS lines
    FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS n FROM texts),
windows AS (
    SELECT doc_id, place, n,
           list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS words
    FROM placed),
twins AS (
    SELECT doc_id, place FROM windows WHERE place + 5 <= n QUALIFY count(*) OVER (PARTITION BY doc_id, words) > 1),
repeats AS (SELECT doc_id, count(DISTINCT place + step) AS covered FROM twins, range(5) AS steps(step) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id)
"""


def version_similarity(versions: DataFrame) -> DataFrame:
    """Compare the fingerprint of each ``text`` with those of its ``edited_text`` and ``next_text``."""
    texts = F.array("text", "edited_text", "next_text")
    fingerprinted = expand_struct(
        versions,
        F.struct(F.transform(texts, lambda text: fingerprint(text)).alias("prints")),
    )
    fingerprints = F.col("prints")
    comparisons = F.transform(
        F.lit([1, 2]),
        lambda i: compare_versions(fingerprints[0], fingerprints[i], "text", texts[i]),
    )
    return expand_struct(
        fingerprinted, F.struct(comparisons["likeness"].alias("likeness"))
    ).select(
        "doc_id",
        F.length(or_empty("text")).cast("long").alias("n_chars"),
        F.sha2(or_empty("edited_text"), 256).alias("edited_sha256"),
        fingerprints[0].alias("fingerprint"),
        fingerprints[1].alias("edited_fingerprint"),
        F.col("likeness")[0].alias("near_edited"),
        F.col("likeness")[1].alias("near_next"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets: counts and a digest of the rule matches, and all spans as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])
            ),
            ",",
        )

    docs = load_documents(spark, data_dir)
    return docs.select(
        "doc_id",
        SecretScanner.fit(docs).spans("text", whole_matches=True).alias("found"),
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in RULE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*RULE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to bit-packed token files, then read back each document's position, length and checksum."""
    output_dir = f"{create_scratch_dir(spark, 'tokens')}/corpus"
    encoder = DocumentEncoder(
        spark, resolve_tokenizer_path("byte_bpe_50k.json"), end_id=2
    )
    write_token_files(load(spark, data_dir, "documents"), encoder, output_dir)
    return read_token_files(spark, output_dir).drop("ids")


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and how many documents share 80% of its five-word shingles."""
    return cluster_near_duplicates(load_documents(spark, data_dir))


def training_pieces(docs: DataFrame) -> DataFrame:
    """Split the documents into chunks of up to 2,048 word-level tokens."""
    return chunk_documents(
        docs,
        DocumentEncoder(
            docs.sparkSession, resolve_tokenizer_path("word_bpe_49k.json"), end_id=0
        ),
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into as few sequences as possible and return each chunk's sequence and offset."""
    return pack_pieces(training_pieces(load_documents(spark, data_dir)).drop("ids"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on two thirds of the documents and predict the language of every document."""
    docs = load_documents(spark, data_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    prediction = LanguageIdentifier.fit(docs.where(~held_out)).predict("text")
    predicted = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("of")
    )
    return predicted.select("doc_id", "held_out", "of.*")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with byte-level BPE, returning digests of the token ids and decoded bytes."""
    codec = ByteBpe(spark, resolve_tokenizer_path("byte_bpe_50k.tiktoken"))
    round_tripped = load_documents(spark, data_dir).select(
        "doc_id", codec.round_trip("text").alias("coded")
    )
    return round_tripped.select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("coded.ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def chat_round_trip(
    turns: DataFrame, part_turns: int = chat.TURNS_PER_PART
) -> DataFrame:
    """Format conversations, parse the output, and return digests of the turns and of the text in the loss spans."""
    newline = F.lit("\n")
    parsed_turns = chat.parse_turns("formatted", "open_role")
    lines = F.transform(
        parsed_turns,
        lambda turn: F.concat(turn["role"], newline, turn["text"], newline),
    )
    parts = chat.format_conversations(turns, part_turns=part_turns)
    parsed_cols = alias_columns(
        lines=lines,
        loss=chat.extract_masked_text("formatted", "loss_spans"),
        chars=F.length("formatted"),
    )
    parts = expand_struct(parts, F.struct(*parsed_cols))

    is_single_part = (F.col("part") == 0) & (F.col("n_turns") < part_turns)
    short_summaries = parts.where(is_single_part).select(
        "conv_id",
        F.size("lines").cast("long").alias("n_turns"),
        F.sha2(F.array_join("lines", ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.col("chars").cast("long").alias("formatted_chars"),
    )
    schema = short_summaries.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    # Per-part SHA-256 digests cannot be merged, so hash the parts of a long conversation incrementally, in order.
    def hash_conversations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for conv_id, conversation in groupby(rows, lambda row: row["conv_id"]):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = 0
            loss_chars = 0
            formatted_chars = 0
            for part in conversation:
                turns_hash.update("".join(part["lines"]).encode())
                loss_hash.update(part["loss"].encode())
                n_turns += len(part["lines"])
                loss_chars += len(part["loss"])
                formatted_chars += part["chars"]
            values = (
                conv_id,
                n_turns,
                turns_hash.hexdigest(),
                loss_chars,
                loss_hash.hexdigest(),
                formatted_chars,
            )
            yield pa.record_batch([[value] for value in values], arrow_schema)

    long_conv_parts = parts.where(~is_single_part).select(
        "conv_id", "part", "lines", "loss", "chars"
    )
    return short_summaries.union(
        long_conv_parts.repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(hash_conversations, schema)
    )


def periodic_run_summary(docs: DataFrame) -> DataFrame:
    """Report each document's periodic run count, highest-exponent run, and digests of all runs and retained words."""

    def max_by_exponent(best: Column, run: Column) -> Column:
        return F.when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    with_runs = find_runs(docs.select("doc_id", "text"))
    lines = F.transform(
        "runs",
        lambda run: F.format_string(
            "%s,%s,%s\n", run["start"], run["length"], run["period"]
        ),
    )
    retained_words = F.regexp_extract_all(or_empty("collapsed_text"), F.lit(WORD), 0)
    return expand_struct(
        with_runs, F.aggregate("runs", F.get("runs", 0), max_by_exponent)
    ).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "start",
        "length",
        "period",
        F.expr("1000 * length div period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2(F.array_join(retained_words, " "), 256).alias("collapsed_sha256"),
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hundredth id, return the ten other embeddings with the highest quantised inner product."""
    vectors = load(spark, data_dir, "embeddings")
    return BitSlicedIndex.build(vectors).search(
        vectors.where(F.col("vec_id") % 100 == 0)
    )


TOP_INNER_PRODUCTS_SQL = """
WITH quantised AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v)::BIGINT AS score
    FROM quantised q JOIN quantised c ON q.vec_id <> c.vec_id WHERE q.vec_id % 100 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 10
"""


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantise each embedding to a 16-byte code and report its error, its label's total error and a codebook digest."""
    vectors = load(spark, data_dir, "embeddings").select("vec_id", "label", "embedding")
    codebooks, encoded = ProductQuantiser().fit(vectors)
    # Wrap the label in a struct to make the join null-safe.
    encoded = encoded.withColumn("label", F.struct("label"))
    label_errors = encoded.groupBy("label").agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(
        ",".join(map(str, codebooks.entries.ravel().tolist())).encode()
    ).hexdigest()
    return lookup_join(encoded, label_errors, ["label"], row_key=["vec_id"]).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )
