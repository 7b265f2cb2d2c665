"""Document fingerprints as invertible Bloom lookup tables of paragraph digests (Goodrich and Mitzenmacher, 2011).

Each digest is inserted into one cell in each of three subtables. Subtracting two sketches cancels out the shared
paragraphs, regardless of how many there are. Peeling then decodes the digests that differ: a pure cell (one holding
a single digest) yields its digest, and removing that digest from its other cells exposes more pure cells. If the
difference exceeds the sketch's capacity, both sketches are rebuilt with four times as many cells.

All operations are row-level array expressions, so no shuffle or Python UDF is needed. Sketches are sparse, storing
only non-empty cells in sorted order. A text of n paragraphs costs O(n log n) for each width attempted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    flatten,
    get,
    inline,
    lit,
    lpad,
    pmod,
    sequence,
    shiftleft,
    size,
    sort_array,
    split,
    transform,
    trim,
    try_divide,
    when,
    xxhash64,
)

from feedmill.llm.expressions import let, record

NUM_SUBTABLES = 3
DEFAULT_WIDTH = 16
GROWTH_FACTOR = 4
MAX_WIDTH = 1 << 32
PEELING_STEPS = 24
CELL_FIELDS = ("cell", "count", "digests", "checks")


def fingerprint_documents(docs: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Return each row's ``doc_id``, ``n_paragraphs`` and ``fingerprint``, a serialised sketch of ``3 * width`` cells.

    Identical texts have identical fingerprints. Null, empty or blank text yields an empty fingerprint. Duplicate
    rows are preserved, and other columns are ignored.
    """
    sketches = docs.select("doc_id", sketch_text(col("text"), width).alias("version"))
    return sketches.select(
        "doc_id",
        size("version.digests").alias("n_paragraphs"),
        as_text(col("version.cells")).alias("fingerprint"),
    )


def compare_versions(
    pairs: DataFrame, old_col: str, new_col: str, width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Compare two text columns, returning ``doc_id`` and the :func:`diff_sketches` fields for each row.

    Null text is treated as empty. Duplicate rows are preserved, and other columns are ignored.
    """
    diff = diff_sketches(
        sketch_text(col(old_col), width), sketch_text(col(new_col), width), width
    )
    return pairs.select("doc_id", inline(array(diff)))


def split_paragraphs(text: Column) -> Column:
    """Split text into distinct, non-blank lines with leading and trailing spaces trimmed."""
    lines = transform(
        split(coalesce(text, lit("")), r"[\r\n]+"), lambda line: trim(line)
    )
    return array_distinct(array_remove(lines, ""))


def sketch_text(text: Column, width: int = DEFAULT_WIDTH) -> Column:
    """Return a struct of the text's paragraph ``digests`` and the ``cells`` of their sketch."""
    digests = transform(split_paragraphs(text), lambda paragraph: xxhash64(paragraph))
    return let(
        digests,
        lambda hashes: record(
            digests=hashes, cells=_build_sketch(hashes, lit(width).cast("long"))
        ),
    )


def as_text(cells: Column) -> Column:
    """Serialise a sketch as hexadecimal values, with colons between fields and commas between cells."""
    return array_join(
        transform(
            cells, lambda cell: concat_ws(":", *[F.hex(cell[f]) for f in CELL_FIELDS])
        ),
        ",",
    )


def parse_fingerprint(fingerprint: Column) -> Column:
    """Parse a serialised fingerprint into cells for :func:`subtract` and :func:`peel`."""

    def parse_hex(digits: Column) -> Column:
        high, low = (
            conv(lpad(digits, 16, "0").substr(start, 8), 16, 10).cast("long")
            for start in (1, 9)
        )
        return shiftleft(high, 32).bitwiseOR(low)

    def parse_cell(text: Column) -> Column:
        return record(
            **{
                name: parse_hex(split(text, ":")[i])
                for i, name in enumerate(CELL_FIELDS)
            }
        )

    return transform(array_remove(split(fingerprint, ","), ""), parse_cell)


def diff_sketches(old: Column, new: Column, width: int = DEFAULT_WIDTH) -> Column:
    """Return a struct describing the difference between two :func:`sketch_text` results of the given width.

    ``removed`` and ``added`` are the sorted digests unique to the old and new text, respectively. ``likeness`` is the
    Jaccard similarity of the paragraph sets, or 1 if both are empty. ``n_cells`` is the sketch size at which
    decoding succeeded.
    """
    widths = [width]
    while widths[-1] < MAX_WIDTH:
        widths.append(widths[-1] * GROWTH_FACTOR)

    def compare(pair: Column) -> Column:
        def get_cells(side: str, trial_width: Column) -> Column:
            return when(trial_width == width, pair[side]["cells"]).otherwise(
                _build_sketch(pair[side]["digests"], trial_width)
            )

        def try_decode(state: Column, trial_width: Column) -> Column:
            decoded = peel(
                subtract(get_cells("old", trial_width), get_cells("new", trial_width)),
                trial_width,
            )
            return when(state["found"].isNotNull(), state).otherwise(
                record(found=decoded, width=trial_width)
            )

        def build_result(state: Column) -> Column:
            removed, added = (
                _get_digests_by_sign(state["found"], sign) for sign in (1, -1)
            )
            old_count = size(pair["old"]["digests"])
            similarity = try_divide(old_count - size(removed), old_count + size(added))
            return record(
                removed=removed,
                added=added,
                likeness=when(size(state["found"]) == 0, 1.0).otherwise(similarity),
                n_cells=NUM_SUBTABLES * state["width"],
            )

        initial = record(
            found=lit(None).cast("array<struct<digest:long,sign:long>>"),
            width=lit(0).cast("long"),
        )
        return aggregate(
            lit(widths).cast("array<long>"), initial, try_decode, build_result
        )

    return let(record(old=old, new=new), compare)


def subtract(left: Column, right: Column) -> Column:
    """Subtract two sketches. Digests only in ``left`` count as +1, and digests only in ``right`` count as -1."""
    negated = transform(right, lambda cell: cell.withField("count", -cell["count"]))
    return _sum_by_cell(concat(left, negated))


def peel(cells: Column, width: Column | int = DEFAULT_WIDTH) -> Column:
    """Decode a difference sketch into (``digest``, ``sign``) structs, or null if it is too small to decode fully."""
    width = lit(width).cast("long")

    def peel_once(state: Column, _: Column) -> Column:
        def remove_pure_items(pure_items: Column) -> Column:
            negated = flatten(
                transform(
                    pure_items,
                    lambda item: _build_cell_entries(
                        item["digest"], -item["sign"], width
                    ),
                )
            )
            next_state = record(
                cells=_sum_by_cell(concat(state["cells"], negated)),
                found=concat(state["found"], pure_items),
            )
            return when(size(pure_items) > 0, next_state)

        return when(
            size(state["cells"]) > 0,
            let(_find_pure_items(state["cells"]), remove_pure_items),
        ).otherwise(state)

    initial = record(
        cells=cells, found=array().cast("array<struct<digest:long,sign:long>>")
    )
    steps = sequence(lit(1), lit(PEELING_STEPS))
    return aggregate(
        steps,
        initial,
        peel_once,
        lambda state: when(size(state["cells"]) == 0, state["found"]),
    )


def _checksum(digest: Column) -> Column:
    return xxhash64(digest)


def _find_pure_items(cells: Column) -> Column:
    """Return the distinct digests in pure cells. The checksum distinguishes one digest from three with mixed signs."""
    pure_cells = F.filter(
        cells,
        lambda cell: (F.abs(cell["count"]) == 1)
        & (cell["checks"] == _checksum(cell["digests"])),
    )
    sorted_items = sort_array(
        transform(
            pure_cells, lambda cell: record(digest=cell["digests"], sign=cell["count"])
        )
    )
    return let(
        sorted_items,
        lambda items: transform(_find_run_starts(items, "digest"), lambda i: items[i]),
    )


def _get_digests_by_sign(items: Column, sign: int) -> Column:
    return sort_array(
        transform(
            F.filter(items, lambda item: item["sign"] == sign),
            lambda item: item["digest"],
        )
    )


def _build_sketch(digests: Column, width: Column) -> Column:
    return _sum_by_cell(
        flatten(
            transform(
                digests,
                lambda digest: _build_cell_entries(digest, lit(1).cast("long"), width),
            )
        )
    )


def _build_cell_entries(digest: Column, sign: Column, width: Column) -> Column:
    """Build the cell entries for a digest, one per subtable."""
    indices = [
        table * width + pmod(xxhash64(digest, lit(table)), width)
        for table in range(NUM_SUBTABLES)
    ]
    return array(
        *[
            record(cell=index, count=sign, digests=digest, checks=_checksum(digest))
            for index in indices
        ]
    )


def _find_run_starts(sorted_items: Column, field: str) -> Column:
    """Return the start index of each run of equal ``field`` values in a sorted array."""
    return array_compact(
        transform(
            sorted_items,
            lambda item, i: when(
                (i == 0) | (item[field] != get(sorted_items, i - 1)[field]), i
            ),
        )
    )


def _sum_by_cell(entries: Column) -> Column:
    """Aggregate entries by cell and drop cells that cancel out to zero."""

    def merge(acc: Column, entry: Column) -> Column:
        xor_sums = {
            name: acc[name].bitwiseXOR(entry[name]) for name in ("digests", "checks")
        }
        return record(cell=acc["cell"], count=acc["count"] + entry["count"], **xor_sums)

    def sum_runs(sorted_entries: Column, starts: Column) -> Column:
        def sum_run(start: Column, run_index: Column) -> Column:
            last = coalesce(get(starts, run_index + 1), size(sorted_entries)) - 1
            merged = aggregate(
                sequence(start + 1, last),
                sorted_entries[start],
                lambda acc, i: merge(acc, sorted_entries[i]),
            )
            return when(last == start, sorted_entries[start]).otherwise(merged)

        return transform(starts, sum_run)

    cells = let(
        sort_array(entries),
        lambda items: let(
            _find_run_starts(items, "cell"), lambda starts: sum_runs(items, starts)
        ),
    )
    return F.filter(
        cells,
        lambda cell: (cell["count"] != 0)
        | (cell["digests"] != 0)
        | (cell["checks"] != 0),
    )
