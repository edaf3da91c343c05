"""Fingerprints for paragraph-level diffs between document versions, using Spark expressions.

A fingerprint is an invertible Bloom lookup table (IBLT; Goodrich and Mitzenmacher 2011; Eppstein et
al. 2011) of the text's paragraph digests. Subtracting one table from another cancels any number of
shared paragraphs. The difference is decoded by peeling: a digest is recovered from a *pure* cell,
which holds only that digest, and removing it can make other cells pure. If peeling stalls, both
tables are rebuilt at four times the size.

Each row is processed independently, with no shuffle, in ``O(n log n)`` time for ``n`` paragraphs.
Duplicate rows get identical results. These are column expressions: other columns are unaffected,
and empty input yields empty output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from nextshelf.functions.columns import ColumnOrName, as_column, alias_columns
from nextshelf.llm.expressions import let, or_empty

# Each digest is hashed to one cell per sub-table. A fingerprint has WIDTH cells per sub-table.
NUM_SUBTABLES = 3
WIDTH = 8

_MAX_ATTEMPTS = 14
_MAX_PEEL_ROUNDS = 48
_LOW_32_MASK = 2**32 - 1
_CELL_SCHEMA = "struct<count: int, digests: bigint, checks: int>"
_PEEL_STATE_SCHEMA = f"struct<cells: array<{_CELL_SCHEMA}>, removed: array<bigint>, added: array<bigint>, stuck: boolean>"
_ATTEMPT_SCHEMA = "struct<removed: array<bigint>, added: array<bigint>, n_cells: int, complete: boolean>"


def paragraph_digests(text: ColumnOrName) -> Column:
    """Return the distinct 64-bit digests of a text's trimmed, non-blank lines."""
    lines = F.regexp_extract_all(or_empty(text), F.lit(r"\S(?:[^\n]*\S)?"), 0)
    return F.array_distinct(F.transform(lines, lambda line: F.xxhash64(line)))


def fingerprint(text: ColumnOrName, width: int = WIDTH) -> Column:
    """Return a text's IBLT, serialized as a fixed number of ``count:digests:checks`` cells.

    The result depends only on the set of paragraphs. Null, empty and blank texts produce an empty table.
    """
    cells = _table(paragraph_digests(text), F.lit(width))
    serialized = F.transform(
        cells,
        lambda cell: F.concat_ws(":", cell["count"], cell["digests"], cell["checks"]),
    )
    return F.array_join(serialized, ",")


def compare_versions(
    old: ColumnOrName, new: ColumnOrName, old_text: ColumnOrName, new_text: ColumnOrName
) -> Column:
    """Diff two fingerprints of the same width and return the result as a struct.

    ``removed`` and ``added`` are the sorted digests of paragraphs found only in the old or only in
    the new version. ``likeness`` is the Jaccard similarity of the paragraph sets, or 1 if both are
    empty. ``n_cells`` is the table size at which decoding succeeded. The texts are read only if
    the fingerprints are too small to decode the difference.
    """

    def compare(old: Column, new: Column) -> Column:
        def try_decode(attempt: Column) -> Column:
            width = (F.size(old) / NUM_SUBTABLES * F.pow(F.lit(4), attempt)).cast("int")
            resized = _subtract_tables(
                _table(paragraph_digests(old_text), width),
                _table(paragraph_digests(new_text), width),
            )
            return _peel_table(
                F.when(attempt == 0, _subtract_tables(old, new)).otherwise(resized)
            )

        def summarize(result: Column) -> Column:
            old_count = (
                F.aggregate(old["count"], F.lit(0), lambda total, count: total + count)
                / NUM_SUBTABLES
            )
            similarity = F.try_divide(
                old_count - F.size(result["removed"]),
                old_count + F.size(result["added"]),
            )
            fields = alias_columns(
                removed=F.sort_array(result["removed"]),
                added=F.sort_array(result["added"]),
                likeness=F.coalesce(similarity, F.lit(1.0)),
                n_cells=result["n_cells"],
            )
            return F.when(result["complete"], F.struct(*fields)).otherwise(
                F.raise_error("a table could not be peeled")
            )

        return F.aggregate(
            F.sequence(F.lit(0), F.lit(_MAX_ATTEMPTS - 1)),
            F.lit(None).cast(_ATTEMPT_SCHEMA),
            lambda result, attempt: F.when(result["complete"], result).otherwise(
                try_decode(attempt)
            ),
            summarize,
        )

    return let(
        _parse_cells(as_column(old)),
        lambda old: let(_parse_cells(as_column(new)), lambda new: compare(old, new)),
    )


def _make_cell(count: Column, digests: Column, checksums: Column) -> Column:
    return F.struct(*alias_columns(count=count, digests=digests, checks=checksums))


def _singleton_cells(digests: Column, count: int) -> Column:
    """Build one cell per digest, each with the given ``count``."""
    return F.transform(
        digests, lambda digest: _make_cell(F.lit(count), digest, F.hash(digest))
    )


def _combine_cells(left: Column, right: Column, sign: int) -> Column:
    digests, checksums = (
        left[field].bitwiseXOR(right[field]) for field in ("digests", "checks")
    )
    return _make_cell(left["count"] + sign * right["count"], digests, checksums)


def _subtract_tables(left: Column, right: Column) -> Column:
    return F.zip_with(
        left,
        right,
        lambda left_cell, right_cell: _combine_cells(left_cell, right_cell, -1),
    )


def _parse_cells(serialized: Column) -> Column:
    def parse_cell(fields: Column) -> Column:
        return _make_cell(
            fields[0].cast("int"), fields[1].cast("long"), fields[2].cast("int")
        )

    return F.transform(
        F.split(serialized, ","), lambda entry: let(F.split(entry, ":"), parse_cell)
    )


def _table(digests: Column, width: Column) -> Column:
    empty = F.array_repeat(
        F.struct(F.lit(0), F.lit(0), F.lit(0)).cast(_CELL_SCHEMA), NUM_SUBTABLES * width
    )
    return let(
        empty,
        lambda cells: let(
            _singleton_cells(digests, 1),
            lambda entries: _insert_entries(cells, entries),
        ),
    )


def _insert_entries(cells: Column, entries: Column) -> Column:
    """Add each entry to the cells it hashes to.

    Spark arrays are immutable, so updates are sorted by cell rather than applied in place. Each
    update is packed into a long, with the cell index in the high 32 bits and the 1-based entry index
    in the low 32 bits. Entry index 0 is a sentinel that marks the start of each cell's updates.
    """

    def encode_updates(entry: Column, index: Column) -> Column:
        width = (F.size(cells) / NUM_SUBTABLES).cast("long")
        cell_indices = (
            table * width + F.pmod(F.xxhash64(entry["digests"], width + table), width)
            for table in range(NUM_SUBTABLES)
        )
        return F.array(
            *(F.shiftleft(cell_index, 32) + index + 1 for cell_index in cell_indices)
        )

    def apply_updates(updates: Column, boundaries: Column) -> Column:
        def add_entry(cell: Column, position: Column) -> Column:
            entry = F.element_at(
                entries, updates[position].bitwiseAND(_LOW_32_MASK).cast("int")
            )
            return _combine_cells(cell, entry, 1)

        def update_cell(cell: Column, index: Column) -> Column:
            first = boundaries[index] + 1
            last = boundaries[index + 1] - 1
            return F.when(first > last, cell).otherwise(
                F.aggregate(F.sequence(first, last), cell, add_entry)
            )

        return F.transform(cells, update_cell)

    def group_and_apply(updates: Column) -> Column:
        positions = F.sequence(F.lit(0), F.size(updates) - 1)
        boundaries = F.filter(
            positions, lambda position: updates[position].bitwiseAND(_LOW_32_MASK) == 0
        )
        return let(boundaries, lambda boundaries: apply_updates(updates, boundaries))

    sentinels = F.sequence(
        F.lit(0).cast("long"), F.shiftleft(F.size(cells).cast("long"), 32), F.lit(2**32)
    )
    return let(
        F.sort_array(
            F.concat(sentinels, F.flatten(F.transform(entries, encode_updates)))
        ),
        group_and_apply,
    )


def _peel_table(difference: Column) -> Column:
    """Recover the digests in a difference table, peeling all pure cells in each round."""

    def find_pure_digests(cells: Column, count: int) -> Column:
        pure = F.filter(
            cells,
            lambda cell: (cell["count"] == count)
            & (cell["checks"] == F.hash(cell["digests"])),
        )
        return F.array_distinct(pure["digests"])

    def peel(state: Column, removed: Column, added: Column) -> Column:
        inverses = F.concat(_singleton_cells(removed, -1), _singleton_cells(added, 1))
        stalled = F.size(removed) + F.size(added) == 0
        cells = F.when(stalled, state["cells"]).otherwise(
            let(inverses, lambda entries: _insert_entries(state["cells"], entries))
        )
        removed = F.concat(state["removed"], removed)
        added = F.concat(state["added"], added)
        return F.struct(
            *alias_columns(cells=cells, removed=removed, added=added, stuck=stalled)
        )

    def run_round(state: Column, _: Column) -> Column:
        next_state = let(
            find_pure_digests(state["cells"], 1),
            lambda removed: let(
                find_pure_digests(state["cells"], -1),
                lambda added: peel(state, removed, added),
            ),
        )
        return F.when(state["stuck"], state).otherwise(next_state)

    def build_result(state: Column) -> Column:
        cells = state["cells"]
        complete = F.forall(
            cells, lambda cell: (cell["count"] == 0) & (cell["digests"] == 0)
        )
        fields = alias_columns(
            removed=state["removed"],
            added=state["added"],
            n_cells=F.size(cells),
            complete=complete,
        )
        return F.struct(*fields)

    initial_state = F.struct(difference, F.array(), F.array(), F.lit(False)).cast(
        _PEEL_STATE_SCHEMA
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_MAX_PEEL_ROUNDS)),
        initial_state,
        run_round,
        build_result,
    )
