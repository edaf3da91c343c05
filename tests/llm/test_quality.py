import re
import textwrap
from collections import Counter

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from nextshelf.llm import quality
from nextshelf.llm.quality import (
    QualityRules,
    assess_quality,
    clean_documents,
    line_failure_reason,
)
from nextshelf.llm.queries import WORD_STATISTICS_SQL, quality_verdicts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_prose,
    load_sample_texts,
    with_conflicting_columns,
)


def reference_statistics(table):
    connection = duckdb.connect()
    connection.register("documents", table)
    result = connection.sql(WORD_STATISTICS_SQL)
    return result.columns, sorted(result.fetchall())


def test_sample_data_matches_reference_sql_and_labels(spark, sample_dir):
    result = quality_verdicts(spark, sample_dir)
    rows = collect_by_doc_id(result)
    columns, expected = reference_statistics(
        pq.read_table(f"{sample_dir}/documents.parquet")
    )
    assert (
        sorted(tuple(row[name] for name in columns) for row in rows.values())
        == expected
    )

    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    labelled_rows = [(label["quality"], rows[label["doc_id"]]) for label in labels]
    good_kept = [
        row.kept for is_good, row in labelled_rows if is_good and not row.base_failed
    ]
    bad_kept = [row.kept for is_good, row in labelled_rows if not is_good]
    assert sum(good_kept) >= 0.99 * len(good_kept) and sum(bad_kept) <= 0.05 * len(
        bad_kept
    )


def test_edge_case_texts_match_reference_sql(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 5,
        "a " * 6,
        "a b c d e f\na b c d e g",
        "x\n \nx\n \nx \nx",
        "a\u00a0b #|<\x0bc",
    ]
    docs = documents(
        spark, [*texts, generate_prose(0, 60_000) + " " + generate_prose(0, 900)]
    )
    columns, expected = reference_statistics(docs.toArrow())
    assert (
        sorted(
            map(
                tuple,
                assess_quality(with_conflicting_columns(docs))
                .select(*columns)
                .collect(),
            )
        )
        == expected
    )


def reference_verdict(text, rules=QualityRules()):
    """Return failed line counts by reason, the cleaned text and the ``kept`` flag, checking lines in reverse order."""
    lines = text.split("\n")
    reasons = []
    words = re.findall(quality.WORD, text)
    for line, next_line in reversed(list(zip(lines, [*lines[1:], ""]))):
        num_entries = len(re.findall(quality._SEPARATOR, line)) + 1
        is_menu = num_entries > 1 or re.search(rules.menu_entry, line, re.A)
        is_noisy = (
            len("".join(re.findall(quality._NOISE, line)))
            > len(line) * rules.max_noise_share
        )
        is_full_width = 30 <= len(line) <= 132 and len(line) + len(
            next_line.split(" ")[0]
        ) >= len(next_line)
        is_wrapped = (
            is_full_width and re.search(quality.WORD, next_line) and reasons[0] is None
        )
        violations = {
            "navigation": is_menu and len(line) <= num_entries * rules.max_entry_chars,
            "boilerplate": len(line) <= rules.max_notice_chars
            and re.search(rules.notice, line, re.A),
            "punctuation": is_noisy
            or not (re.search(quality._SENTENCE_END, line, re.A) or is_wrapped),
        }
        reasons.insert(
            0,
            next(
                (
                    name
                    for name in violations
                    if violations[name] and re.search(quality.WORD, line)
                ),
                None,
            ),
        )
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    valid_lines = [line for line, reason in zip(lines, reasons) if not reason]
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    total_chars = len("".join(lines))
    is_kept = (
        len(words) >= max(10, 5 * len(repeated_positions))
        and (total_chars - len("".join(valid_lines))) / total_chars
        <= rules.max_lost_share
    )
    return *map(reasons.count, quality.FAILURE_REASONS), "\n".join(valid_lines), is_kept


def test_verdicts_match_python_reference_and_preserve_wrapped_prose(spark, sample_dir):
    sentence = generate_prose(3, 60).replace(".", "") + "."
    wrapped = [textwrap.fill(sentence, width) for width in (50, 72, 120)]
    unterminated = [wrapped[1][:-1], f"{wrapped[1][:-1]}\n\n{generate_prose(4, 9)}"]
    texts = [
        *wrapped,
        *unterminated,
        *EDGE_CASE_TEXTS,
        *load_sample_texts(sample_dir).values(),
    ]
    columns = [
        *(f"n_{reason}_lines" for reason in quality.FAILURE_REASONS),
        "clean_text",
        "kept",
    ]
    rows = collect_by_doc_id(
        assess_quality(documents(spark, texts)).select("doc_id", *columns)
    )
    assert [rows[doc_id][1:] for doc_id in range(len(texts))] == [
        reference_verdict(text or "") for text in texts
    ]
    assert [(rows[doc_id].clean_text, rows[doc_id].kept) for doc_id in range(3)] == [
        (text, True) for text in wrapped
    ]
    assert not rows[3].kept and not rows[4].kept


def test_patterns_are_configurable_for_other_languages(spark):
    rules = QualityRules(menu_entry="^Startseite$", notice="Alle Rechte vorbehalten")
    lines_df = documents(spark, ["Startseite", "Alle Rechte vorbehalten."]).orderBy(
        "doc_id"
    )
    assert [
        row[0]
        for row in lines_df.select(line_failure_reason(F.col("text"), rules)).collect()
    ] == ["navigation", "boilerplate"]


def test_reports_failure_reason_for_each_line(spark):
    expected_reasons = {
        "Home | News | Sport | Contact": "navigation",
        "« Previous page": "navigation",
        "Copyright 2021 Example Ltd. All rights reserved.": "boilerplate",
        "cheap shoes best price free delivery": "punctuation",
        "BUY!! NOW!! WOW!!": "punctuation",
        "win### big$$$ today.***": "punctuation",
        "They said, “It costs $5 & no more in any of our shops.”": None,
        "これは文です。": None,
        "The steps are these:": None,
        generate_prose(0, 40) + " Our privacy policy is discussed here.": None,
        " ": None,
    }
    assert (
        dict(
            documents(spark, list(expected_reasons))
            .select("text", line_failure_reason(F.col("text")))
            .collect()
        )
        == expected_reasons
    )


def test_removes_failing_lines_then_drops_documents_over_loss_threshold(spark):
    body = generate_prose(1, 50)
    menu = "Home | News | Sport"
    long_menu = " | ".join(generate_prose(2, 60).split())
    texts = [
        f"{menu}\n{body}\n\nAll rights reserved.",
        f"{long_menu}\n{body}",
        body,
        body,
        *EDGE_CASE_TEXTS,
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, [0, 1, None, None, *range(2, 2 + len(EDGE_CASE_TEXTS))])
    )
    result = clean_documents(docs)
    assert result.columns == docs.columns
    rows = sorted(result.select("text", "doc_id", "kept").collect(), key=str)
    assert sorted(map(tuple, rows), key=lambda row: row[0]) == [
        (body, None, "extra")
    ] * 2 + [(body + "\n", 0, "extra")]


def test_plan_has_no_python_udfs_shuffles_or_repeated_evaluation(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    plan = (
        assess_quality(docs)
        .filter("kept")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert (
        "Python" not in plan
        and "Exchange" not in plan
        and plan.count("array_distinct") == 2
    )


def test_empty_input_returns_no_rows(spark):
    assert clean_documents(documents(spark, [])).collect() == []
