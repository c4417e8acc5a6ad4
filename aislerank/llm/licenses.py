"""Find license notices with an exact set-similarity join between text blocks and templates, in built-in Spark SQL.

Text is split on non-alphanumeric ASCII characters, and A-Z is lowercased. Tokens are word bigrams, which prevents a
template from matching the same words in a different order. Blocks are twice as long as the longest template and
overlap by half, so a notice always fits inside one block regardless of line breaks. A template's containment in a
block is the fraction of its distinct tokens that occur in the block.

The corpus is scanned once. The scan emits only occurrences of template tokens, since no other token can contribute to
containment. Spark broadcasts the templates when their stored size allows it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    lit,
    posexplode,
    posexplode_outer,
    raise_error,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    translate,
    when,
)

from aislerank.llm.corpus import DOCUMENT_KEY, select_keyed_texts
from aislerank.llm.license_notices import PHRASES, TEMPLATES
from aislerank.operators.combining import union_tables
from aislerank.sources.scratch import WorkTable
from aislerank.sources.tables import records_to_dataframe

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _tokens(texts: DataFrame) -> DataFrame:
    """Return one row per word, with its position (``place``) and the bigram ``token`` that starts there.

    The token is null for the last word and for texts with no words.
    """
    words = regexp_extract_all(
        translate("text", _CAPITALS, _CAPITALS.lower()), lit(_WORD_PATTERN), 0
    )
    cols = [name for name in texts.columns if name != "text"]
    bigrams = arrays_zip(
        col("words").alias("word"), F.slice("words", 2, size("words")).alias("next")
    )
    rows = texts.select(*cols, words.alias("words")).select(
        *cols, posexplode_outer(bigrams).alias("place", "pair")
    )
    return rows.select(
        *cols, "place", concat("pair.word", lit(" "), "pair.next").alias("token")
    )


def _wording(
    spark: SparkSession, templates: Sequence[tuple], phrases: Sequence[tuple]
) -> DataFrame:
    """Tokenize the templates and phrases. Phrases have a null family, and ``span`` is an entry's token count."""
    entries = sorted({*map(tuple, templates)}) + [
        (None, *phrase) for phrase in sorted({*map(tuple, phrases)})
    ]
    records = [
        dict(zip(("entry", "family", "label", "text"), (index, *entry)))
        for index, entry in enumerate(entries)
    ]
    tokens = _tokens(
        records_to_dataframe(
            spark, records, "entry int, family string, label string, text string"
        )
    )
    with_span = tokens.withColumn(
        "span", count("token").over(Window.partitionBy("entry"))
    )
    too_short_error = raise_error(
        concat(lit("A notice needs two words at least: "), "label")
    )
    return with_span.filter(
        when(col("span") > 0, col("token").isNotNull()).otherwise(too_short_error)
    )


def _concat_labels(labels: Column) -> Column:
    return array_join(sort_array(collect_set(labels)), ",")


class LicenseScan:
    """Detect license notices in a DataFrame with ``doc_id`` and ``text`` columns.

    ``templates`` holds (family, label, text) tuples and ``phrases`` holds (label, text) tuples; every text needs at
    least two words. A block matches when the containment is at least ``percent`` percent.

    Null and empty texts have no words. Results are reported once per distinct id and text, including null ids.
    """

    def __init__(
        self,
        docs: DataFrame,
        templates: Sequence[tuple[str, str, str]] = TEMPLATES,
        phrases: Sequence[tuple[str, str]] = PHRASES,
        percent: int = 80,
    ) -> None:
        if not 0 < percent <= 100:
            raise ValueError("The containment must be from 1 to 100 per cent")
        self._percent = percent
        self._wording = WorkTable(_wording(docs.sparkSession, templates, phrases)).rows
        self._stride = (self._wording.agg(F.max("span")).first()[0] or 0) + 1
        vocabulary = WorkTable(
            self._wording.select("token", lit(True).alias("known")).distinct()
        ).rows
        doc_tokens = _tokens(select_keyed_texts(docs)).join(vocabulary, "token", "left")
        # Also keep the row for each document's last word, which gives the document length.
        rows = WorkTable(
            doc_tokens.filter(col("known") | col("token").isNull()).drop("known")
        ).rows
        self._occurrences = rows.filter(col("token").isNotNull())
        self._ends = rows.filter(col("token").isNull())

    def phrase_places(self) -> DataFrame:
        """Return each phrase match: ``doc_id``, ``text_key``, ``label`` and the 0-based index of its first ``word``."""
        phrases = self._wording.filter(col("family").isNull()).withColumnRenamed(
            "place", "offset"
        )
        start_word = (col("place") - col("offset")).cast("bigint").alias("word")
        aligned = self._occurrences.join(phrases, "token").groupBy(
            *DOCUMENT_KEY, "entry", "label", "span", start_word
        )
        complete = aligned.agg(size(collect_set("offset")).alias("found")).filter(
            col("found") == col("span")
        )
        return complete.select(*DOCUMENT_KEY, "label", "word")

    def matches(self) -> DataFrame:
        """Return every (block, template) pair that meets the containment threshold.

        The columns are ``doc_id``, ``text_key``, ``block_start`` (in words), ``family``, ``label`` and ``containment``.
        """
        by_token = union_tables(
            self._occurrences.select("token", "place"), self._wording.select("token")
        ).groupBy("token")
        frequencies = WorkTable(by_token.agg(count("place").alias("frequency"))).rows
        rarest_first = sort_array(collect_set(struct("frequency", "token")))["token"]

        template_tokens = self._wording.filter(col("family").isNotNull()).join(
            frequencies, "token"
        )
        templates = template_tokens.groupBy("entry", "family", "label").agg(
            rarest_first.alias("wanted")
        )
        with_min_overlap = templates.withColumn(
            "needed", expr(f"int(({self._percent} * size(wanted) + 99) div 100)")
        )
        # Prefix filter: a block with none of these tokens cannot reach the minimum overlap.
        prefix = F.slice("wanted", 1, size("wanted") - col("needed") + 1)
        prefixes = WorkTable(
            with_min_overlap.select("*", explode(prefix).alias("token"))
        ).rows

        block_start = floor(col("place") / self._stride) * self._stride
        starts = explode(
            array(block_start, greatest(block_start - self._stride, lit(0)))
        ).alias("block_start")
        block_tokens = (
            self._occurrences.repartition(*DOCUMENT_KEY)
            .join(frequencies, "token")
            .select("*", starts)
        )
        blocks = block_tokens.groupBy(*DOCUMENT_KEY, "block_start").agg(
            rarest_first.alias("held")
        )

        candidates = blocks.select(
            "*", posexplode("held").alias("position", "token")
        ).join(prefixes, "token")
        length_filter = size("held") >= col("needed")
        # Positional filter: the block must have enough tokens left, starting from the first shared token.
        pos_filter = size("held") - col("position") >= col("needed")
        overlaps = candidates.filter(length_filter & pos_filter).withColumn(
            "both", array_intersect("wanted", "held")
        )
        unique_matches = overlaps.filter(
            (size("both") >= col("needed")) & (get("both", 0) == col("token"))
        )
        containment = (size("both") / size("wanted")).alias("containment")
        return unique_matches.select(
            *DOCUMENT_KEY, "block_start", "family", "label", containment
        )

    def report(self) -> DataFrame:
        """Return one summary row per document.

        The columns are ``doc_id``, ``n_words``, ``n_base`` (number of phrase matches), their ``first_word`` and
        ``last_word`` (or null), their ``base_labels``, all ``labels``, and the highest containment as ``score``: 1 for
        a phrase, 0 if nothing matches. Within a family, only the templates with the highest containment contribute
        labels, including ties. Labels are deduplicated, sorted and comma-separated.
        """
        max_containment = F.max("containment").over(
            Window.partitionBy(*DOCUMENT_KEY, "family")
        )
        best_matches = (
            self.matches()
            .withColumn("best", max_containment)
            .filter(col("containment") == col("best"))
        )
        findings = union_tables(
            self._ends.select(*DOCUMENT_KEY, "place"),
            self.phrase_places().withColumn("containment", lit(1.0)),
            best_matches.select(*DOCUMENT_KEY, "label", "containment"),
        )
        report = findings.groupBy(*DOCUMENT_KEY).agg(
            coalesce(F.max("place") + 1, lit(0)).cast("bigint").alias("n_words"),
            count("word").alias("n_base"),
            F.min("word").alias("first_word"),
            F.max("word").alias("last_word"),
            _concat_labels(when(col("word").isNotNull(), col("label"))).alias(
                "base_labels"
            ),
            _concat_labels(col("label")).alias("labels"),
            coalesce(F.max("containment"), lit(0.0)).alias("score"),
        )
        return report.drop("text_key")
