"""Line-level quality filtering of documents, using Spark expressions and no shuffle.

Every line is tested against navigation, boilerplate and punctuation rules. The lines that fail
are removed, and a document that loses too much of its text this way is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextshelf.functions.columns import alias_columns
from nextshelf.llm.expressions import let, or_empty, unique_column_name, expand_struct

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
WINDOW = 5
FAILURE_REASONS = ("navigation", "boilerplate", "punctuation")

# Separators between menu entries, and menu entries that make up a whole line.
_SEPARATOR = r" [|>»›•·] "
_MENU_ENTRY = (
    r"(?i)^\W*+(home|menu|search|log ?(in|out)|sign (in|up|out)|(next|previous)( page)?|back to top|read more"
    r"|skip to (main )?content|share( this)?|(about|contact)( us)?)\W*+$"
)
# Legal and technical notices on web pages.
_BOILERPLATE_NOTICE = (
    r"(?i)all rights reserved|(licensed|released) under |copyright (©|\(c\)|\d{4})|privacy policy|cookie policy"
    r"|uses? cookies|terms of (use|service)|enable javascript|subscribe to our|lorem ipsum"
)
# Sentence terminators in Latin, Arabic, Indic and East Asian scripts, or a trailing colon introducing the next line.
_SENTENCE_END = r"""[.!?…]["'”’»)\]]*+(\s|$)|[؟۔।。！？]|:\s*+$"""
_NOISE = SYMBOL + r"+|[!?]{2,}"


@dataclass(frozen=True)
class QualityRules:
    """Quality filter thresholds. Shares are fractions of code points unless stated otherwise."""

    # A document is rejected if it has fewer words, or a higher percentage of them in repeated five-word windows.
    min_words: int = 10
    max_repeat_percent: int = 20
    # A line with separators is navigation if its entries are at most this long on average.
    max_entry_chars: int = 24
    # A line containing a notice is boilerplate only if the line is at most this long.
    max_notice_chars: int = 160
    # A line fails on punctuation if it has no sentence terminator, or exceeds this share of symbols and repeated marks.
    max_noise_share: float = 0.1
    # A line in this length range may be hard-wrapped, and then passes if the next lines complete its sentence.
    wrap_chars: tuple[int, int] = (30, 132)
    # A document is rejected if the removed lines account for more than this share of its text, excluding newlines.
    max_lost_share: float = 0.3
    # Patterns for whole-line menu entries and boilerplate notices. The defaults are English.
    menu_entry: str = _MENU_ENTRY
    notice: str = _BOILERPLATE_NOTICE


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add each document's quality statistics, its ``clean_text`` and a ``kept`` flag.

    The statistics describe the original text: ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words in
    five-word windows that occur twice or more). ``base_failed`` flags texts that are too short or
    too repetitive. ``n_<reason>_lines`` and ``lost_share`` report what the line rules removed.

    A null text is treated as empty: it has no words and is rejected. Blank lines pass all rules. Each
    text is assessed in full and independently, so duplicate rows get identical results. Existing
    columns with these names are replaced, and empty input produces empty output.
    """
    return expand_struct(docs, _assess_text(or_empty("text"), rules))


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the documents that pass ``assess_quality``, with failing lines removed from ``text``."""
    temp_col = unique_column_name(docs, "assessment")
    assessed = docs.withColumn(
        temp_col, F.explode(F.array(_assess_text(or_empty("text"), rules)))
    )
    return (
        assessed.filter(F.col(temp_col)["kept"])
        .withColumn("text", F.col(temp_col)["clean_text"])
        .drop(temp_col)
    )


def line_failure_reason(line: Column, rules: QualityRules = QualityRules()) -> Column:
    """Return the first of ``FAILURE_REASONS`` that applies to a line in isolation, or null if it passes."""
    n_chars = F.length(line)
    is_menu = let(
        F.regexp_count(line, F.lit(_SEPARATOR)) + 1,
        lambda n_entries: (n_entries > 1)
        & (n_chars <= n_entries * rules.max_entry_chars),
    )
    return (
        F.when(~line.rlike(WORD), None)
        .when(
            is_menu
            | ((n_chars <= rules.max_entry_chars) & line.rlike(rules.menu_entry)),
            "navigation",
        )
        .when(
            (n_chars <= rules.max_notice_chars) & line.rlike(rules.notice),
            "boilerplate",
        )
        .when(~line.rlike(_SENTENCE_END) | _is_noisy(line, rules), "punctuation")
    )


def _is_noisy(line: Column, rules: QualityRules) -> Column:
    return (
        F.length(line) - F.length(F.regexp_replace(line, _NOISE, ""))
        > F.length(line) * rules.max_noise_share
    )


def _exempt_wrapped_lines(lines: Column, rules: QualityRules) -> Column:
    """Clear the failure reason for each run of hard-wrapped lines immediately followed by a passing line."""

    def classify_line(line: Column, index: Column) -> Column:
        text = line["text"]
        next_text = F.get(lines, index + 1)["text"]
        # The next line fits the wrap width, and this line plus the next word would have exceeded it.
        is_full = F.length(text) + F.length(
            F.substring_index(next_text, " ", 1)
        ) >= F.length(next_text)
        is_wrapped = (
            (line["fault"] == "punctuation")
            & F.length(text).between(*rules.wrap_chars)
            & is_full
        )
        pass_code = F.when(text.rlike(WORD), "p").otherwise("-")
        return (
            F.when(line["fault"].isNull(), pass_code)
            .when(is_wrapped & ~_is_noisy(text, rules), "w")
            .otherwise("-")
        )

    def apply_exemption(line: Column, passes: Column) -> Column:
        return F.struct(
            *alias_columns(text=line["text"], fault=F.when(~passes, line["fault"]))
        )

    runs = F.regexp_extract_all(
        F.array_join(F.transform(lines, classify_line), ""), F.lit("w*+[p-]"), 0
    )
    pass_mask = F.flatten(
        F.transform(runs, lambda run: F.array_repeat(run.endswith("p"), F.length(run)))
    )
    return F.when(
        F.array_contains(lines["fault"], "punctuation"),
        F.zip_with(lines, pass_mask, apply_exemption),
    ).otherwise(lines)


def _assess_text(text: Column, rules: QualityRules) -> Column:
    checked = F.transform(
        F.split(text, "\n"),
        lambda line: F.struct(
            *alias_columns(text=line, fault=line_failure_reason(line, rules))
        ),
    )
    lines = let(checked, lambda lines: _exempt_wrapped_lines(lines, rules))
    counts = let(F.regexp_extract_all(text, F.lit(WORD), 0), _word_counts)

    def build_assessment(lines: Column, counts: Column) -> Column:
        n_words = counts["n_words"]
        n_repeat_words = counts["n_repeat_words"]
        base_failed = (n_words < rules.min_words) | (
            100 * n_repeat_words > rules.max_repeat_percent * n_words
        )
        failed_lines = F.filter(lines, lambda line: line["fault"].isNotNull())
        lost_share = F.zeroifnull(
            F.try_divide(
                _total_chars(failed_lines["text"]), _total_chars(lines["text"])
            )
        )
        nonblank_lines = F.filter(lines["text"], lambda line: line.rlike(WORD))
        fields = alias_columns(
            n_words=n_words,
            word_chars=counts["word_chars"],
            n_symbols=F.regexp_count(text, F.lit(SYMBOL)).cast("long"),
            n_dup_lines=let(nonblank_lines, _count_duplicates).cast("long"),
            n_repeat_words=n_repeat_words,
            base_failed=base_failed,
            kept=~base_failed & (lost_share <= rules.max_lost_share),
            **{
                f"n_{reason}_lines": _count_occurrences(lines["fault"], reason)
                for reason in FAILURE_REASONS
            },
            lost_share=lost_share,
            clean_text=F.array_join(
                F.filter(lines, lambda line: line["fault"].isNull())["text"], "\n"
            ),
        )
        return F.struct(*fields)

    return let(
        lines, lambda lines: let(counts, lambda counts: build_assessment(lines, counts))
    )


def _total_chars(texts: Column) -> Column:
    return F.length(F.array_join(texts, "")).cast("long")


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_occurrences(values: Column, target: str) -> Column:
    return F.size(F.filter(values, lambda value: value == target)).cast("long")


def _word_counts(words: Column) -> Column:
    starts = F.sequence(F.lit(0), F.size(words) - WINDOW)
    windows = F.transform(
        starts,
        lambda start: F.concat_ws(
            " ", *(words[start + offset] for offset in range(WINDOW))
        ),
    )
    # Most texts have no duplicate windows, and a hash set check is much faster than the sort that locates them.
    n_covered = let(
        windows,
        lambda windows: F.when(
            _count_duplicates(windows) > 0, _count_words_in_repeats(windows)
        ),
    )
    n_repeated = F.zeroifnull(F.when(F.size(words) > WINDOW, n_covered)).cast("long")
    return F.struct(
        *alias_columns(
            n_words=F.size(words).cast("long"),
            word_chars=_total_chars(words),
            n_repeat_words=n_repeated,
        )
    )


def _count_words_in_repeats(windows: Column) -> Column:
    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return entry["words"].isin(
                F.get(sorted_windows, index - 1)["words"],
                F.get(sorted_windows, index + 1)["words"],
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, index: F.least(
                start - F.get(starts, index - 1), F.lit(WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, increment: acc + increment)

    sorted_windows = F.sort_array(
        F.transform(
            windows,
            lambda words, start: F.struct(*alias_columns(words=words, start=start)),
        )
    )
    return let(let(sorted_windows, find_duplicate_starts), count_covered_words)
