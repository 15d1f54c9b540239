"""SQL expressions that find and replace text spans. Offsets are zero-based code points; ends are exclusive."""

# Arrays and texts are processed in chunks of these sizes to keep the cost near linear on very long texts.
_SCAN_BLOCK_SIZE = 64
_PAGE_CHARS = 1024


def let_sql(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` in ``body``; Spark would inline it into every lambda call."""
    return f"transform(array({value}), {name} -> {body})[0]"


def prefix_scan_sql(values: str, combine: str) -> str:
    """Build a prefix scan of an integer array, with a leading 0. ``combine`` is a two-placeholder format string."""

    def sequential_scan_sql(array: str, initial: str) -> str:
        step = combine.format("element_at(so_far, -1)", "item")
        return f"aggregate({array}, array({initial}), (so_far, item) -> concat(so_far, array({step})))"

    block_indices = f"sequence(0, int(size(scanned) div {_SCAN_BLOCK_SIZE}))"
    blocks = f"transform({block_indices}, n -> slice(scanned, n * {_SCAN_BLOCK_SIZE} + 1, {_SCAN_BLOCK_SIZE}))"
    block_totals = f"transform(blocks, block -> aggregate(block, 0, (so_far, item) -> {combine.format('so_far', 'item')}))"
    block_scans = f"transform(blocks, (block, n) -> slice({sequential_scan_sql('block', 'bases[n]')}, 2, {_SCAN_BLOCK_SIZE}))"
    body = let_sql(
        "bases",
        sequential_scan_sql(block_totals, "0"),
        f"concat(array(0), flatten({block_scans}))",
    )
    return let_sql("scanned", values, let_sql("blocks", blocks, body))


def regex_spans_sql(text: str, pattern: str) -> str:
    """Build SQL for the leftmost non-overlapping regex matches, as structs of ``start``, ``end`` and ``value``."""
    gaps = f"slice(split({text}, r'{pattern}', -1), 1, size(found))"
    ends = prefix_scan_sql(
        f"zip_with({gaps}, found, (gap, value) -> length(gap) + length(value))",
        "{} + {}",
    )
    span = "named_struct('start', ends[n + 1] - length(value), 'end', ends[n + 1], 'value', value)"
    spans = let_sql("ends", ends, f"transform(found, (value, n) -> {span})")
    return let_sql(
        "found",
        f"regexp_extract_all({text}, r'{pattern}', 0)",
        f"if(size(found) = 0, array(), {spans})",
    )


def paged_text_sql(text: str, body: str) -> str:
    """Split a text into fixed-size pages and bind them for use by ``paged_substring_sql`` in ``body``."""
    return let_sql(
        "pages", f"regexp_extract_all({text}, '(?s).{{1,{_PAGE_CHARS}}}+', 0)", body
    )


def paged_substring_sql(start: str, length: str) -> str:
    """Slice the text bound by ``paged_text_sql``. A plain substring would rescan the text from its start each time."""
    pages = f"slice(pages, int(({start}) div {_PAGE_CHARS}) + 1, int(({length}) div {_PAGE_CHARS}) + 2)"
    return (
        f"substring(array_join({pages}, ''), ({start}) % {_PAGE_CHARS} + 1, {length})"
    )


def replace_spans_sql(text: str, spans: str, replacement: str) -> str:
    """Build SQL that substitutes ``replacement`` for each span, a struct whose first fields are ``start`` and ``end``.

    The replacement may reference ``span`` and ``width``, the length not covered by an earlier span. A span nested
    in another produces no output.
    """
    running_max_ends = prefix_scan_sql("ordered.end", "greatest({}, {})")
    preceding_text = paged_substring_sql(
        "reach[n]", "greatest(span.start - reach[n], 0)"
    )
    span_replacement = let_sql(
        "width",
        "span.end - greatest(span.start, reach[n])",
        f"if(width > 0, {replacement}, '')",
    )
    parts = f"array_join(transform(ordered, (span, n) -> concat({preceding_text}, {span_replacement})), '')"
    body = paged_text_sql(
        text, f"concat({parts}, substring({text}, element_at(reach, -1) + 1))"
    )
    return let_sql(
        "ordered",
        f"sort_array({spans})",
        f"if(size(ordered) = 0, {text}, {let_sql('reach', running_max_ends, body)})",
    )
