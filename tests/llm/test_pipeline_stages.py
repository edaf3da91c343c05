"""Test the pipeline end to end, and each stage with edge-case rows, conflicting column names and empty input."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from nextshelf.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    collect_by_doc_id,
    documents,
    generate_prose,
    with_conflicting_columns,
)

LONG = generate_prose(1, 30_000)
SHORT = generate_prose(2, 20)
UNNAMED = generate_prose(3, 60)
ROWS = [
    (1, None),
    (2, ""),
    (3, " \n"),
    (4, LONG),
    (5, SHORT),
    (5, SHORT),
    (6, SHORT),
    (None, UNNAMED),
]
EXPECTED_ROWS_BY_STAGE = {
    "quality_rules": ROWS[3:],
    "ngram_jaccard_join": [(1, None), (4, LONG), (5, SHORT), (None, UNNAMED)],
    "suffix_array_dedup": ROWS,
    "secret_scans": ROWS,
}


def table(spark, rows):
    docs = documents(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows])
    null_string = F.lit(None).cast("string")
    metadata_columns = {
        "lang": null_string,
        "source": null_string,
        "n_chars": F.length("text").cast("long"),
    }
    return with_conflicting_columns(docs.withColumns(metadata_columns))


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_filter_stage_handles_edge_case_rows(spark, name, stage):
    docs = table(spark, ROWS)
    result = stage(spark, docs, "")
    rows = result.collect()
    assert result.dtypes == docs.dtypes
    assert sorted(((row.doc_id, row.text) for row in rows), key=repr) == sorted(
        EXPECTED_ROWS_BY_STAGE[name], key=repr
    )
    assert all(
        row.n_chars == (None if row.text is None else len(row.text)) for row in rows
    )
    assert {row[column] for row in rows for column in CONFLICTING_COLUMNS} == {"extra"}


def test_packing_includes_all_edge_case_rows(spark):
    chunks = corpus_pipeline.pack_sequences(spark, table(spark, ROWS), "").collect()
    assert sorted(repr(chunk.doc_id) for chunk in chunks if chunk.piece == 0) == sorted(
        repr(doc_id) for doc_id, _ in ROWS
    )
    assert [chunk.length for chunk in chunks if chunk.doc_id in (1, 2, 3)] == [1, 1, 1]
    assert {chunk.doc_id for chunk in chunks if chunk.piece > 0} == {4}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows(spark, name, stage):
    assert stage(spark, table(spark, []), "").collect() == []


def test_pipeline_applies_all_stages_and_preserves_clean_documents(
    spark, tmp_path, monkeypatch
):
    bodies = [generate_prose(seed, 150) for seed in range(6)]
    shared_passage = generate_prose(9, 55)
    # The token below is a fake credential.
    texts = [
        bodies[0],
        "BUY!! NOW!! " * 40,
        f"Home | News\n{bodies[1]}",
        bodies[1],
        f"{bodies[1]} One more.",
        None,
    ]
    texts += [
        f"{bodies[2]}X{shared_passage}",
        f"{bodies[3]}Y{shared_passage}",
        f"{bodies[4]} token = a1b2c3d4e5 {bodies[5]}",
    ]
    table = pa.table(
        {
            "doc_id": range(9),
            "text": texts,
            "lang": ["en"] * 9,
            "source": ["s"] * 9,
            "n_chars": [0] * 9,
        }
    )
    pq.write_table(table, tmp_path / "documents.parquet")

    stage_inputs = []

    def spy_on(stage):
        def wrapper(spark, docs, sf_dir):
            assert docs.columns == table.column_names
            stage_inputs.append(collect_by_doc_id(docs))
            return stage(spark, docs, sf_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    packed_rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert [sorted(docs) for docs in stage_inputs[1:3]] == [
        [0, 2, 3, 4, 6, 7, 8],
        [0, 2, 6, 7, 8],
    ]
    expected_texts = {
        0: bodies[0],
        2: bodies[1],
        6: bodies[2] + "X",
        7: bodies[3] + "Y",
        8: f"{bodies[4]} token = [SECRET] {bodies[5]}",
    }
    assert {
        doc_id: row.text for doc_id, row in stage_inputs[4].items()
    } == expected_texts
    assert all(row.n_chars == len(row.text) for row in stage_inputs[4].values())

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    expected_tokens = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for doc_id, text in expected_texts.items()
    }
    assert {row.doc_id: row.ids for row in packed_rows} == expected_tokens
    corpus_pipeline.write_sequences(spark, str(tmp_path), str(tmp_path / "sequences"))
    sequences = pq.read_table(tmp_path / "sequences").to_pylist()
    assert 1 < len(sequences) < len(expected_tokens)
    for sequence in sequences:
        assert sequence["ids"] == [
            token
            for chunk in sequence["pieces"]
            for token in expected_tokens.pop(chunk["doc_id"])
        ]
    assert not expected_tokens
