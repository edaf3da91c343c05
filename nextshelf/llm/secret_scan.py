"""Detect credentials in text using regex rules and formats inferred from labelled examples.

Every long run of token characters is a *candidate*, as is each of its slash-separated segments.
Each candidate is scored against every format, regardless of length. It is a secret if it is much more
likely under some format's automaton than under any non-secret automaton. Positive examples come from
rule matches in the corpus, synthetic credentials for common providers, and the caller. Negative
examples are ordinary words from the corpus, paths and identifiers built from them, and numbers.
"""

from __future__ import annotations

import random
import re
import string
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextshelf.functions.arrow import nest, numbers
from nextshelf.functions.columns import ColumnOrName
from nextshelf.llm.automata import Automaton
from nextshelf.llm.batches import map_texts, split_text_batches, to_utf8_buffer
from nextshelf.llm.scratch import ScratchDirectory

# Each rule is (kind, pattern, minimum secret length). The pattern's last group captures the secret.
RULES = (
    (
        "assign",
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    ("access", r"(AKIA[A-Z0-9]{16,})", 20),
    ("hex", r"([0-9a-f]{24,})", 24),
)
RULE_KINDS = tuple(kind for kind, _, _ in RULES)

# Minimum candidate length. Shorter runs of token characters are treated as ordinary words.
MIN_LENGTH = 16

_ALPHANUMERIC = string.ascii_letters + string.digits
# Published access token formats: name, prefix, and the alphabet and lengths of the random part.
_CREDENTIAL_FORMATS = (
    ("temporary_access", "ASIA", string.ascii_uppercase + "234567", (16,)),
    ("github", "ghp_", _ALPHANUMERIC, (36,)),
    ("gitlab", "glpat-", _ALPHANUMERIC + "_-", (20,)),
    ("google", "AIza", _ALPHANUMERIC + "_-", (35,)),
    ("npm", "npm_", _ALPHANUMERIC, (36,)),
    ("stripe", "sk_live_", _ALPHANUMERIC, (24, 99)),
    ("upper_hex", "", "0123456789ABCDEF", (32, 40, 64)),
    ("base64", "", _ALPHANUMERIC + "+/", (40, 43)),
)
_TOKEN_CHARACTERS = (_ALPHANUMERIC + "+/_-").encode()
_IS_TOKEN_BYTE = np.isin(np.arange(256), list(_TOKEN_CHARACTERS))
_IS_SEGMENT_BYTE = _IS_TOKEN_BYTE & (np.arange(256) != ord("/"))
_NON_SECRET_KIND = ""
_SLICE_BYTES = 2**21
_SPANS_SCHEMA = "array<struct<kind: string, start: bigint, stop: bigint>>"

Span = tuple[int, int, str]


def generate_synthetic_credentials(count: int = 200) -> dict[str, list[str]]:
    """Generate random strings in common access token formats, so these can be detected without labelled data."""
    rng = random.Random(0)
    return {
        name: [
            prefix + "".join(rng.choices(alphabet, k=rng.choice(lengths)))
            for _ in range(count)
        ]
        for name, prefix, alphabet, lengths in _CREDENTIAL_FORMATS
    }


def _generate_negative_examples(
    words: Sequence[bytes], count: int = 300
) -> Iterator[list[bytes]]:
    """Yield examples of each kind of non-secret token: words, numbers, and paths and identifiers built from them."""
    rng = random.Random(0)
    numerals = [
        str(rng.randrange(10 ** rng.randint(1, 24))).encode() for _ in range(count)
    ]
    yield from (list(words), numerals)
    # Random letter sequences approximate words from languages missing from the corpus.
    random_words = [
        bytes(rng.choices(string.ascii_lowercase.encode(), k=rng.randint(2, 9)))
        for _ in range(count)
    ]
    parts = [
        *random_words,
        *(word for word in words[:: 1 + len(words) // count] if len(word) < MIN_LENGTH),
    ]
    parts += [numeral[:4] for numeral in numerals[: count // 4]]
    separators_by_case = {
        bytes.lower: (b"/", b"_", b"-"),
        bytes.upper: (b"_", b"-"),
        bytes.title: (b"", b"", b"/", b"_"),
    }
    for apply_case, separators in separators_by_case.items():
        compounds = (rng.choices(parts, k=rng.randint(3, 8)) for _ in range(count))
        yield [
            b"".join(
                apply_case(part) + rng.choice(separators) for part in compound
            ).rstrip(b"/_-")
            for compound in compounds
        ]


@dataclass(frozen=True)
class SecretFormat:
    """An inferred secret format, with its examples' sorted lengths and maximum surprisal in bits per character."""

    automaton: Automaton
    lengths: np.ndarray
    worst_bits: float
    has_slashes: bool

    @classmethod
    def infer(cls, examples: Sequence[bytes]) -> SecretFormat:
        automaton, (data, offsets) = Automaton.infer(examples), to_utf8_buffer(
            pa.array(examples)
        )
        lengths = np.diff(offsets)
        bits = automaton.surprisal(data, offsets[:-1], lengths)
        return cls(
            automaton, np.unique(lengths), (bits / lengths).max(), ord("/") in data
        )

    def surprisal(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return each token's surprisal in bits. Likelihood decays quadratically with distance from a known length."""
        insertion_points = np.searchsorted(self.lengths, lengths)
        length_distances = np.abs(
            self.lengths.take([insertion_points - 1, insertion_points], mode="clip")
            - lengths
        ).min(axis=0)
        return self.automaton.surprisal(data, starts, lengths) + 2 * np.log2(
            1 + length_distances
        )


@dataclass(frozen=True)
class SecretScanner:
    """Detects and redacts secrets, scanning each row's full text independently and without a shuffle.

    Null and empty texts have no secrets. Results are column expressions, so other columns are
    unaffected. A scanner fitted on an empty table uses only the rules and the labelled examples.
    """

    formats: Mapping[str, SecretFormat]
    harmless: Sequence[Automaton]
    # Minimum log-likelihood ratio, in bits, of a secret format over the best non-secret automaton.
    min_evidence_bits: float = 16.0
    # Candidates with fewer distinct characters are treated as placeholders.
    min_distinct: int = 8

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labelled: Mapping[str, Sequence[str]] | None = None,
        max_examples: int = 2000,
        max_sample_bytes: int = 2**18,
    ) -> SecretScanner:
        """Infer a format for each kind in ``labelled`` (synthetic credentials by default) and for each rule's matches.

        Each rule's distinct matches, as well as ordinary words, are sampled from ``docs`` by hash.
        Each sample is capped at ``max_examples`` values and ``max_sample_bytes`` total bytes.
        """
        examples = defaultdict(list)
        for kind, values in (
            generate_synthetic_credentials() if labelled is None else labelled
        ).items():
            examples[kind] += filter(_is_valid_candidate, map(str.encode, values))
        for kind, value in _sample_examples(docs, max_examples, max_sample_bytes):
            examples[kind].append(value)
        non_secret_automata = list(
            map(
                Automaton.infer,
                _generate_negative_examples(examples.pop(_NON_SECRET_KIND, [])),
            )
        )
        return cls(
            {
                f"like_{kind}": SecretFormat.infer(values)
                for kind, values in examples.items()
                if values
            },
            non_secret_automata,
        )

    def spans(self, text: ColumnOrName, whole_matches: bool = False) -> Column:
        """Return secret spans (``kind``, ``start``, ``stop``) in code points, sorted by start, then ``RULES`` order.

        Inferred matches have the kind ``like_<label>`` and are included only if no rule match covers them.
        An assignment's span covers its value, or starts at its keyword if ``whole_matches`` is set.
        """
        return map_texts(
            text,
            partial(self._span_lists, whole_matches=whole_matches),
            _SPANS_SCHEMA,
            _SLICE_BYTES,
        )

    def redacted(self, text: ColumnOrName, placeholder: str = "[SECRET]") -> Column:
        """Replace each secret, or group of overlapping secrets, with ``placeholder``. Nulls are preserved."""

        def redact_batch(texts: pa.Array) -> pa.Array:
            spans = self._span_lists(texts)
            has_secrets = pc.greater(pc.list_value_length(spans), 0)
            pairs = zip(
                texts.filter(has_secrets).to_pylist(),
                spans.filter(has_secrets).to_pylist(),
            )
            redacted_texts = pa.array(
                [
                    _redact_spans(text, text_spans, placeholder)
                    for text, text_spans in pairs
                ],
                texts.type,
            )
            return pc.replace_with_mask(texts, has_secrets, redacted_texts)

        return map_texts(text, redact_batch, "string", _SLICE_BYTES)

    def _span_lists(self, texts: pa.Array, whole_matches: bool = False) -> pa.Array:
        data, offsets = to_utf8_buffer(texts)
        matches = _find_rule_matches(texts, data, offsets, whole_matches)
        matches = sorted(
            [*matches, *self._inferred_matches(data, offsets, matches)],
            key=lambda span: span[0],
        )
        starts, stops = (
            np.array([span[i] for span in matches], np.int64) for i in (0, 1)
        )
        rows = np.searchsorted(offsets, starts, "right") - 1

        # Convert to code points. Secrets are ASCII, so both ends shift by the continuation bytes before the start.
        continuations = np.flatnonzero(data >> 6 == 2)
        shifts = (
            offsets[rows]
            + np.searchsorted(continuations, starts)
            - np.searchsorted(continuations, offsets[rows])
        )
        columns = [
            pa.array([kind for _, _, kind in matches], pa.string()),
            starts - shifts,
            stops - shifts,
        ]
        entries = pa.StructArray.from_arrays(columns, ["kind", "start", "stop"])
        return nest(np.bincount(rows, minlength=len(texts)), entries)

    def _inferred_matches(
        self, data: np.ndarray, offsets: np.ndarray, rule_matches: list[Span]
    ) -> Iterator[Span]:
        """Yield inferred matches. A secret token is split only if a segment scores higher for a slash-free format."""
        tokens, segments = (
            _find_unmatched_tokens(data, offsets, rule_matches, MIN_LENGTH, byte_mask)
            for byte_mask in (_IS_TOKEN_BYTE, _IS_SEGMENT_BYTE)
        )
        if not self.formats or not len(tokens[0]):
            return
        parent_indices = np.searchsorted(tokens[0], segments[0], "right") - 1
        is_proper_segment = segments[1] < tokens[1][parent_indices]
        starts, lengths = (
            np.append(token_values, segment_values[is_proper_segment])
            for token_values, segment_values in zip(tokens, segments)
        )
        (kinds, scores), parent_indices = (
            self._evidence(data, starts, lengths),
            parent_indices[is_proper_segment],
        )
        token_scores, segment_scores = np.split(scores, [len(tokens[0])])
        is_slash_free = np.array(
            [not self.formats[kind].has_slashes for kind in kinds[len(token_scores) :]],
            bool,
        )
        keep_full_token = token_scores > 0
        keep_full_token[
            parent_indices[
                is_slash_free & (segment_scores > token_scores[parent_indices])
            ]
        ] = False
        for i in np.flatnonzero(
            (scores > 0) & np.append(keep_full_token, ~keep_full_token[parent_indices])
        ):
            yield starts[i], starts[i] + lengths[i], kinds[i]

    def _evidence(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each candidate's most likely format and its log-likelihood ratio in bits (0 for non-secrets)."""
        bits = np.array(
            [fmt.surprisal(data, starts, lengths) for fmt in self.formats.values()]
        )
        best_formats = bits.argmin(axis=0)
        min_bits = bits.min(axis=0)
        scores = (
            np.min(
                [
                    automaton.surprisal(data, starts, lengths)
                    for automaton in self.harmless
                ],
                axis=0,
            )
            - min_bits
        )
        # Reject outliers whose surprisal exceeds the format's worst example by more than one bit per character.
        fits_format = min_bits <= lengths * (
            np.array([fmt.worst_bits for fmt in self.formats.values()])[best_formats]
            + 1
        )
        is_secret = fits_format & (scores >= self.min_evidence_bits)
        for i in np.flatnonzero(is_secret):
            is_secret[i] = (
                len(np.unique(data[starts[i] : starts[i] + lengths[i]]))
                >= self.min_distinct
            )
        return np.array(list(self.formats), object)[best_formats], scores * is_secret


def _is_valid_candidate(value: bytes) -> bool:
    return len(value) >= MIN_LENGTH and not value.translate(None, _TOKEN_CHARACTERS)


def _redact_spans(text: str, spans: list[dict], placeholder: str) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += text[cursor : span["start"]], placeholder
        cursor = max(cursor, span["stop"])
    return "".join([*parts, text[cursor:]])


def _find_rule_matches(
    texts: pa.Array, data: np.ndarray, offsets: np.ndarray, whole_matches: bool = False
) -> list[Span]:
    """Return each rule's matches as byte spans in ``data``. Arrow's much faster regex engine prefilters the texts."""
    spans = []
    for kind, pattern, min_length in RULES:
        find_matches = re.compile(pattern.encode()).finditer
        for row in np.flatnonzero(
            numbers(pc.match_substring_regex(texts, pattern).fill_null(False))
        ):
            for match in find_matches(data, offsets[row], offsets[row + 1]):
                if match.end(1) - match.start(1) >= min_length:
                    spans.append((*match.span(0 if whole_matches else 1), kind))
    return spans


def _find_unmatched_tokens(
    data: np.ndarray,
    offsets: np.ndarray,
    rule_matches: list[Span],
    min_length: int,
    byte_mask: np.ndarray = _IS_TOKEN_BYTE,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of tokens of at least ``min_length`` bytes not contained in any rule match."""
    in_token = byte_mask.take(data)
    continues_token = np.zeros(len(data) + 1, bool)
    continues_token[1:-1] = in_token[1:] & in_token[:-1]
    continues_token[offsets] = False
    starts = np.flatnonzero(in_token & ~continues_token[:-1])
    stops = np.flatnonzero(in_token & ~continues_token[1:]) + 1
    starts, stops = (
        starts[stops - starts >= min_length],
        stops[stops - starts >= min_length],
    )

    match_starts, match_stops = np.array(
        [(0, 0), *sorted(span[:2] for span in rule_matches)]
    ).T
    is_unmatched = (
        stops
        > np.maximum.accumulate(match_stops)[
            np.searchsorted(match_starts, starts, "right") - 1
        ]
    )
    return starts[is_unmatched], (stops - starts)[is_unmatched]


def _extract_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the rule matches that are valid candidates, plus each text's middle word as a negative example."""
    for batch in split_text_batches(batches, "text", _SLICE_BYTES):
        data, offsets = to_utf8_buffer(batch["text"])
        matches, raw = _find_rule_matches(batch["text"], data, offsets), data.tobytes()
        examples = {
            (kind, raw[start:stop])
            for start, stop, kind in matches
            if _is_valid_candidate(raw[start:stop])
        }
        starts, lengths = _find_unmatched_tokens(
            data, offsets, matches, MIN_LENGTH // 4
        )
        first_indices = np.searchsorted(starts, offsets)
        middle_indices = ((first_indices[:-1] + first_indices[1:]) // 2)[
            np.diff(first_indices) > 0
        ]
        examples |= {
            (_NON_SECRET_KIND, raw[starts[i] : starts[i] + lengths[i]])
            for i in middle_indices
        }
        if examples:
            yield pa.record_batch(
                [pa.array(column) for column in zip(*examples)], ["kind", "value"]
            )


def _sample_examples(
    docs: DataFrame, max_examples: int, max_bytes: int
) -> list[tuple[str, bytes]]:
    with ScratchDirectory(docs.sparkSession, "examples") as scratch:
        examples = scratch.store(
            docs.select("text")
            .mapInArrow(_extract_examples, "kind string, value binary")
            .distinct()
        )
        by_hash = examples.orderBy(F.xxhash64("value"), "value")
        samples = (
            by_hash.filter(F.col("kind") == kind).limit(max_examples)
            for kind in (*RULE_KINDS, _NON_SECRET_KIND)
        )
        cumulative_bytes = F.sum(F.length("value")).over(
            Window.partitionBy("kind").orderBy(F.length("value"), "value")
        )
        sample = (
            reduce(DataFrame.union, samples)
            .withColumn("taken", cumulative_bytes)
            .filter(F.col("taken") <= max_bytes)
        )
        return sorted((kind, bytes(value)) for kind, value, _ in sample.collect())
