"""Detect personal data (PII) with fixed rules, then bootstrap from those matches to identifiers that no rule covers.

Rule matches are the seeds. The words around a seed form context patterns, such as ``call me _``. Patterns and the
values they surround form a bipartite graph, in which a pattern is scored by its values and a value by its best pattern.
Each pass accepts the values of reliable patterns, and those values support further patterns in the next pass.

Everything here is built-in Spark SQL. Texts are scanned in place; only matches and their context are shuffled.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    forall,
    get,
    inline,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    trim,
    try_element_at,
    upper,
    when,
)

from aislerank.llm.corpus import (
    DOCUMENT_KEY,
    select_keyed_texts,
    text_key,
    sanitize_text,
)
from aislerank.operators.combining import (
    with_optimizer_barrier,
    skew_join,
    union_tables,
)
from aislerank.sources.scratch import WorkTable

# The possessive quantifiers and lookbehinds do not change what matches. They keep the search linear and avoid stack
# overflows on long runs of letters or digits.
RULES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
DISCOVERED_KIND = "identifier"
KINDS = (*RULES, DISCOVERED_KIND)

# Candidate identifiers: numbers of six or more digits, or tokens containing a digit, an at sign or an underscore.
_CANDIDATE_PATTERN = (
    r"(?<![\w@])(?:[+(]?[0-9](?:[ ().-]{0,2}+[0-9]){5,}+\w*+"
    r"|(?=[A-Za-z.-]{0,64}+[0-9@_]"
    # Run the unbounded lookahead only once per token to keep the search linear.
    r"|(?:(?<![A-Za-z][.-])|(?<=\G[.-]))[A-Za-z]++(?:[.-][A-Za-z]++)*+[.-]?[0-9@_])"
    r"[\w@]++(?:[.-][\w@]++)*+)"
)
_MIN_CANDIDATE_CHARS = 6
_DIGEST_CHARS = 64
# Every rule match and every candidate contains one of these characters.
_IDENTIFIER_HINT_PATTERN = r"[0-9@_]"
_CONTEXT_CHARS = 48


def _passes_luhn(digits: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.try_cast("int") * (index % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    return (
        aggregate(
            transform(split(reverse(digits), ""), luhn_term),
            lit(0),
            lambda acc, x: acc + x,
        )
        % 10
        == 0
    )


def _is_valid(kind: Column, value: Column) -> Column:
    digits = regexp_replace(value, "[^0-9]", "")
    valid_octets = forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )
    return (
        when(kind == "ip", valid_octets)
        .when(
            kind == "card",
            when(F.length(digits).between(16, 19), _passes_luhn(digits)).otherwise(
                False
            ),
        )
        .when(kind == "phone", F.length(digits).between(8, 15))
        .when(kind == DISCOVERED_KIND, F.length(value) >= _MIN_CANDIDATE_CHARS)
        .otherwise(True)
    )


def _join_key(value: Column) -> Column:
    """Return the join key for a value: the value itself, or its SHA-256 digest if the value is at least as long."""
    return (
        when(F.length(value) >= _DIGEST_CHARS, sha2(value, 256))
        .otherwise(value)
        .alias("value")
    )


def _extract_matches(kind: str, pattern: str) -> Column:
    """Return a struct of the ``kind``, the ``values`` the pattern matches in the text, and the ``gaps`` around them."""
    values = regexp_extract_all("text", lit(pattern), 0)
    return struct(
        lit(kind).alias("kind"),
        values.alias("values"),
        split("text", pattern).alias("gaps"),
    )


def _context_patterns(before: Column, after: Column) -> Column:
    """Build a value's context patterns: the previous one and two words, the next two, and one on either side."""
    left, right = (
        regexp_extract_all(lower(side), lit(r"\p{L}+"), 0) for side in (before, after)
    )
    last, second_last = (try_element_at(left, lit(index)) for index in (-1, -2))
    first, second = get(right, 0), get(right, 1)
    slot, space = lit(" _ "), lit(" ")
    templates = [
        (last, slot),
        (second_last, space, last, slot),
        (last, slot, first),
        (slot, first, space, second),
    ]
    return array_compact(array(*(trim(concat(*template)) for template in templates)))


def _mentions(docs: DataFrame) -> DataFrame:
    """Return valid rule matches and the candidates that overlap none of them, with offsets and context patterns."""
    extractors = array(
        *(
            _extract_matches(kind, pattern)
            for kind, pattern in {**RULES, DISCOVERED_KIND: _CANDIDATE_PATTERN}.items()
        )
    )
    matches = select_keyed_texts(
        docs.filter(col("text").rlike(_IDENTIFIER_HINT_PATTERN))
    ).select(*DOCUMENT_KEY, inline(extractors))
    match_count = size("values")
    gaps = F.slice("gaps", 1, match_count).alias("before"), F.slice(
        "gaps", 2, match_count
    ).alias("after")
    exploded = matches.select(
        *DOCUMENT_KEY,
        "kind",
        posexplode(arrays_zip(col("values").alias("value"), *gaps)),
    )
    segments = exploded.select(
        *DOCUMENT_KEY,
        "kind",
        "pos",
        "col.value",
        (F.length("col.before") + F.length("col.value")).alias("chars"),
        (octet_length("col.before") + octet_length("col.value")).alias("bytes"),
        F.right("col.before", lit(_CONTEXT_CHARS)).alias("before"),
        F.left("col.after", lit(_CONTEXT_CHARS)).alias("after"),
    )
    running_window = Window.partitionBy(*DOCUMENT_KEY, "kind").orderBy("pos")
    spans = (
        segments.repartition(*DOCUMENT_KEY)
        .distinct()
        .withColumns(
            {
                "end": F.sum("chars").over(running_window),
                "end_byte": F.sum("bytes").over(running_window),
            }
        )
        .withColumn("start", col("end") - F.length("value"))
        .withColumn("start_byte", col("end_byte") - octet_length("value"))
        .filter(_is_valid(col("kind"), col("value")))
    )
    is_rule = col("kind") != DISCOVERED_KIND
    doc_window = Window.partitionBy(*DOCUMENT_KEY)
    overlaps_prev = F.max(when(is_rule, col("end"))).over(
        doc_window.orderBy("start")
    ) > col("start")
    overlaps_next = F.min(when(is_rule, col("start"))).over(
        doc_window.orderBy(desc("start"))
    ) < col("end")
    mentions = spans.withColumn(
        "free", is_rule | ~coalesce(overlaps_prev | overlaps_next, lit(False))
    ).filter("free")
    patterns = _context_patterns(col("before"), col("after")).alias("patterns")
    value = _join_key(col("value"))
    return mentions.select(
        *DOCUMENT_KEY, "kind", "start", "end", "start_byte", "end_byte", value, patterns
    )


class PersonalData:
    """Detect and redact personal data in a DataFrame with ``doc_id`` and ``text`` columns.

    The rules take the leftmost non-overlapping matches of each kind, and drop those that fail validation: octets up to
    255 for ``ip``, 16 to 19 digits and the Luhn checksum for ``card``, 8 to 15 digits for ``phone``. ``seeds`` may
    supply additional known identifiers in a ``value`` column.

    A pattern's confidence is ``sum(scores) / (count + 1)`` over its distinct values, so duplicate documents have no
    effect. A pattern is reliable if it reaches ``min_confidence`` and has at least ``min_support`` accepted values.
    Seeds score 1, and other values take the confidence of their best reliable pattern. Iteration stops when a pass
    accepts no new value, or at the optional ``passes`` limit. Identifiers need six characters and have no upper limit.

    Null and empty texts have no matches. Rows are keyed by id and text, so null and duplicate ids are safe.
    """

    def __init__(
        self,
        docs: DataFrame,
        seeds: DataFrame | None = None,
        min_confidence: float = 0.7,
        min_support: int = 3,
        passes: int | None = None,
    ) -> None:
        self._docs = docs
        self._min_confidence = min_confidence
        self._min_support = min_support
        self._mentions = WorkTable(_mentions(docs)).rows
        self._edges = WorkTable(
            self._mentions.select(
                explode("patterns").alias("pattern"), "value"
            ).distinct()
        ).rows
        seed_values = self._mentions.filter(col("kind") != DISCOVERED_KIND).select(
            "value"
        )
        if seeds is not None:
            seed_values = seed_values.union(
                seeds.select(_join_key(col("value").cast("string"))).dropna()
            )
        accepted = WorkTable(seed_values.distinct().withColumn("score", lit(1.0)))
        count = accepted.rows.count()
        for _ in itertools.count() if passes is None else range(passes):
            inferred = skew_join(
                self._edges, self._reliable(accepted.rows), "pattern"
            ).select("value", "confidence")
            accepted = accepted.then(
                accepted.rows.union(inferred)
                .groupBy("value")
                .agg(F.max("score").alias("score"))
            )
            previous_count = count
            count = accepted.rows.count()
            if count == previous_count:
                break
        self._accepted = accepted.rows

    def _reliable(self, accepted: DataFrame) -> DataFrame:
        # Sum as decimals so that the result does not depend on row order.
        total = F.sum(col("score").cast("decimal(7, 6)")).cast("double")
        by_pattern = self._edges.join(accepted, "value", "left").groupBy("pattern")
        patterns = by_pattern.agg(
            (total / (F.count("*") + 1)).alias("confidence"),
            F.count("score").alias("support"),
        )
        return patterns.filter(
            (col("confidence") >= self._min_confidence)
            & (col("support") >= self._min_support)
        )

    def patterns(self) -> DataFrame:
        """Return each reliable ``pattern`` with its ``confidence`` and ``support``."""
        return self._reliable(self._accepted)

    def _finds(self) -> DataFrame:
        is_rule = col("kind") != DISCOVERED_KIND
        discovered = self._mentions.filter(~is_rule).join(self._accepted, "value")
        return union_tables(
            self._mentions.filter(is_rule).withColumn("score", lit(1.0)), discovered
        )

    def spans(self) -> DataFrame:
        """Return ``doc_id`` and ``spans`` (``kind``, ``start``, ``end``, ``score``) once per distinct id and text.

        Offsets are in code points, the end is exclusive, and spans are sorted in ``KINDS`` order and then by start.
        """
        order = array_position(lit(list(KINDS)), col("kind")).alias("order")
        matches = self._finds().select(
            *DOCUMENT_KEY, struct(order, "kind", "start", "end", "score").alias("span")
        )
        spans = transform(
            sort_array(collect_list("span")), lambda span: span.dropFields("order")
        )
        docs_and_matches = union_tables(
            select_keyed_texts(self._docs).drop("text"), matches
        )
        return (
            docs_and_matches.groupBy(*DOCUMENT_KEY)
            .agg(spans.alias("spans"))
            .drop("text_key")
        )

    def redacted(self) -> DataFrame:
        """Return all rows and columns, with each span replaced by a placeholder such as ``[EMAIL]``.

        Overlapping spans use the placeholder of the first. If present, ``n_chars`` is recomputed for redacted texts.
        Rows without a span are unchanged.
        """
        span_window = Window.partitionBy(*DOCUMENT_KEY).orderBy(
            "start_byte", desc("end_byte"), "kind"
        )
        previous_end = F.max("end_byte").over(
            span_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        matches = self._finds().withColumn("done", coalesce(previous_end, lit(0)))
        edit = when(
            col("start_byte") >= col("done"), struct("start_byte", "done", "kind")
        )
        edits = matches.groupBy(*DOCUMENT_KEY).agg(
            sort_array(collect_list(edit)).alias("cuts"),
            F.max("end_byte").alias("rest"),
        )

        # Slice by byte offset, since slicing by code point requires scanning from the start of the string.
        def slice_text(start: Column, end: Column) -> Column:
            return substring(
                "bytes", (start + 1).cast("int"), (end - start).cast("int")
            ).cast("string")

        def redact(edit: Column) -> Column:
            return concat(
                slice_text(edit["done"], edit["start_byte"]),
                lit("["),
                upper(edit["kind"]),
                lit("]"),
            )

        may_contain_pii = coalesce(
            col("text").rlike(_IDENTIFIER_HINT_PATTERN), lit(False)
        )
        rows = self._docs.filter(may_contain_pii).select(
            struct("*").alias("row"),
            text_key().alias("key"),
            sanitize_text().cast("binary").alias("bytes"),
        )
        join_cond = col("row.doc_id").eqNullSafe(col("doc_id")) & (
            col("key") == col("text_key")
        )
        text = concat(
            array_join(transform("cuts", redact), ""),
            slice_text(col("rest"), F.length("bytes")),
        )
        edited = with_optimizer_barrier(
            rows.join(edits.hint("shuffle_hash"), join_cond, "left").select(
                "row", text.alias("new")
            )
        )
        row = col("row").withField("text", coalesce("new", "row.text"))
        if "n_chars" in self._docs.columns:
            length = F.length("new").cast(self._docs.schema["n_chars"].dataType)
            row = row.withField("n_chars", coalesce(length, "row.n_chars"))
        return self._docs.filter(~may_contain_pii).union(
            edited.select(row.alias("row")).select("row.*")
        )
