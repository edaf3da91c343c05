import hashlib
import random
import re
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark import errors
from pyspark.sql import functions as F

from nextshelf.llm.automata import Automaton
from nextshelf.llm.batches import to_utf8_buffer
from nextshelf.llm.queries import secret_findings
from nextshelf.llm.secret_scan import (
    RULE_KINDS,
    SecretScanner,
    generate_synthetic_credentials,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_prose,
    load_sample_texts,
    with_conflicting_columns,
)


# All credentials in this file are synthetic test data.
def make_fake_secret(
    seed, prefix, length, alphabet=string.ascii_letters + string.digits
):
    return prefix + "".join(random.Random(seed).choices(alphabet, k=length))


def make_internal_key(seed):
    return make_fake_secret(seed, "shop-", 4, string.digits) + make_fake_secret(
        seed + 1, "-", 14, string.ascii_uppercase
    )


def find_rule_spans(text, group=2):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span(group))
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def scanner(spark):
    labelled = generate_synthetic_credentials() | {
        "house": [make_internal_key(2 * seed) for seed in range(150)]
    }
    return SecretScanner.fit(
        with_conflicting_columns(
            documents(spark, [generate_prose(seed, 30) for seed in range(400)])
        ),
        labelled,
    )


def scan_spans(spark, scanner, texts):
    rows = collect_by_doc_id(
        with_conflicting_columns(documents(spark, texts)).select(
            "doc_id", scanner.spans("text").alias("spans")
        )
    )
    return [list(map(tuple, rows[doc_id].spans)) for doc_id in range(len(texts))]


def test_state_merging_preserves_prefix_and_generalises_body():
    automaton = Automaton.infer(
        [make_fake_secret(seed, "key_", 30).encode() for seed in range(200)]
    )
    assert 5 <= automaton.n_states <= 8
    assert np.allclose(np.exp2(-automaton.bits).sum(axis=1), 1)
    data, offsets = to_utf8_buffer(
        pa.array([make_fake_secret(999, "key_", 30), make_fake_secret(999, "yek_", 30)])
    )
    valid_prefix_bits, invalid_prefix_bits = automaton.surprisal(
        data, offsets[:-1], np.diff(offsets)
    )
    assert (
        valid_prefix_bits < 30 * 6 + 10 and invalid_prefix_bits > valid_prefix_bits + 20
    )


def test_sample_findings_match_reference_rules(spark, sample_dir):
    rows = collect_by_doc_id(secret_findings(spark, sample_dir))
    for doc_id, text in load_sample_texts(sample_dir).items():
        spans, row = find_rule_spans(text, group=0), rows[doc_id]
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans) for kind in RULE_KINDS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert set(formatted_spans) <= set(row.spans.split(",")) and (
            spans or not row.spans
        )


def test_assignment_findings_span_full_match_and_skip_short_values(spark, tmp_path):
    texts = [f'é Token = "{"ab12" * 6}"', "password = short", None]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = collect_by_doc_id(secret_findings(spark, str(tmp_path)))
    expected_spans = "assign:2:35,hex:11:35"
    assert rows[0][1:] == (
        1,
        0,
        1,
        hashlib.sha256(expected_spans.encode()).hexdigest(),
        expected_spans,
    )
    assert rows[1][1:] == rows[2][1:] == (0, 0, 0, hashlib.sha256(b"").hexdigest(), "")


def test_rule_spans_use_code_point_offsets_on_edge_case_texts(spark, scanner):
    hex_digits = make_fake_secret(0, "", 40, "0123456789abcdef")
    texts = [
        *EDGE_CASE_TEXTS,
        f'🙂 é "API_KEY": \'{hex_digits}\' and {make_fake_secret(1, "AKIA", 16, string.ascii_uppercase)}',
        "token=abc password=token=hunter22 to\u212aen=abcdefgh AKIASHORT",
        hex_digits[:23],
        hex_digits[:24],
        "token =",
        "abcdefgh",
        generate_prose(0, 300_000) + " secret: " + "f" * 100_000,
    ]
    assert scan_spans(spark, scanner, texts) == [
        find_rule_spans(text or "") for text in texts
    ]


def test_detects_unseen_credentials_in_learned_formats_and_ignores_words(
    spark, scanner
):
    secrets = [("like_house", make_internal_key(seed)) for seed in range(1000, 1040)]
    secrets += [
        ("like_github", make_fake_secret(seed, "ghp_", 36)) for seed in range(40)
    ]
    findings = scan_spans(
        spark, scanner, [f"voilà {secret}, and so on" for _, secret in secrets]
    )
    assert findings == [[(kind, 6, 6 + len(secret))] for kind, secret in secrets]

    long_words = [
        generate_prose(seed, 30, "ka lo mi ban dor")
        .replace(" ", "")
        .replace(".", "")[:40]
        for seed in range(40)
    ]
    non_secrets = [
        *long_words,
        "x" * 40,
        "ghp_" + "X" * 36,
        "internationalisation",
        "4785380592391139",
    ]
    assert not any(scan_spans(spark, scanner, non_secrets))


@pytest.mark.parametrize(
    "characters", [string.ascii_letters + string.digits + "+/", "0123456789ABCDEF"]
)
def test_detects_keys_with_lengths_unseen_in_training(spark, scanner, characters):
    for length in (44, 64, 128, 300, 5000):
        findings = scan_spans(
            spark,
            scanner,
            [
                f"see {make_fake_secret(seed, '', length, characters)} here"
                for seed in range(100)
            ],
        )
        assert (
            sum([span[1:] for span in spans] == [(4, 4 + length)] for spans in findings)
            >= 95
        )


def test_detects_keys_in_urls_and_ignores_plain_urls_and_identifiers(spark, scanner):
    findings = scan_spans(
        spark,
        scanner,
        [
            f"https://example.org/api/v2/{make_fake_secret(n, 'ghp_', 36)}/raw"
            for n in range(100)
        ],
    )
    assert sum(spans == [("like_github", 27, 67)] for spans in findings) >= 95

    identifiers = [name for module in (np, pa, pc, F, errors) for name in dir(module)]
    urls = [
        f"https://example.org/docs/{2000 + n % 30}/{name}/page-{n}"
        for n, name in enumerate(identifiers)
    ]
    assert (
        len(identifiers) > 1000
        and sum(map(bool, scan_spans(spark, scanner, identifiers + urls)))
        <= len(identifiers) / 200
    )


def test_spans_match_reference_automaton_traversal(spark, scanner):
    def compute_surprisal(automaton, token):
        state, bits = 0, 0.0
        for symbol in token.encode() + b"\0":
            state, bits = (
                automaton.successors[state, symbol],
                bits + automaton.bits[state, symbol],
            )
        return bits

    def compute_cost(secret_format, token):
        return compute_surprisal(secret_format.automaton, token) + 2 * np.log2(
            1 + min(abs(secret_format.lengths - len(token)))
        )

    def find_inferred_spans(text):
        for match in re.finditer("[A-Za-z0-9+_-]{16,}", text):
            token = match[0]
            bits, kind = min(
                (compute_cost(secret_format, token), kind)
                for kind, secret_format in scanner.formats.items()
            )
            evidence_bits = (
                min(
                    compute_surprisal(automaton, token)
                    for automaton in scanner.harmless
                )
                - bits
            )
            matches_format = (
                bits <= len(token) * (scanner.formats[kind].worst_bits + 1)
                and len(set(token)) >= 8
            )
            is_covered_by_rule = any(
                start <= match.start() and match.end() <= stop
                for _, start, stop in find_rule_spans(text)
            )
            if (
                matches_format
                and evidence_bits >= scanner.min_evidence_bits
                and not is_covered_by_rule
            ):
                yield kind, *match.span()

    keys = [
        make_fake_secret(n, ["", "npm_", "token=", "x-"][n % 4], 10 + n * n // 9)
        for n in range(60)
    ]
    texts = [
        f"{generate_prose(n, 9)} {key} ü {make_internal_key(n)}"
        for n, key in enumerate(keys)
    ]
    expected = [
        sorted(
            [*find_rule_spans(text), *find_inferred_spans(text)],
            key=lambda span: span[1],
        )
        for text in texts
    ]
    assert scan_spans(spark, scanner, texts) == expected


def test_redaction_merges_overlapping_spans(spark, scanner):
    texts = [
        f'é token="{"ab12" * 8}" or {make_internal_key(5000)}.',
        None,
        "",
        "clean",
        "clean",
    ]
    rows = collect_by_doc_id(
        documents(spark, texts).withColumn("text", scanner.redacted("text"))
    )
    assert [rows[doc_id].text for doc_id in range(5)] == [
        'é token="[SECRET]" or [SECRET].',
        *texts[1:],
    ]


def test_scanner_fitted_without_data_or_labels_applies_only_rules(spark):
    rules_only_scanner = SecretScanner.fit(documents(spark, []), labelled={})
    assert scan_spans(spark, rules_only_scanner, []) == []
    assert scan_spans(
        spark, rules_only_scanner, ["passwd=abcdef " + make_fake_secret(0, "ghp_", 36)]
    ) == [[("assign", 7, 13)]]
