"""Exact Jaccard similarity self-join of documents on their word shingles, using prefix trees (tries).

1. Documents with identical sets form an equivalence class, and only one representative takes part in the join.
2. Classes with too many shingles that occur in no other document are pruned, since they cannot match anything.
3. The remaining sets are sorted by a global token order, rarest shingle first. Two similar sets must then share one
   of their first few shingles (prefix filtering).
4. Each set is indexed in the trie of one family, and probes the other families that share a prefix shingle with it.
5. Families are partitioned into cells of bounded size. A task traverses a cell's tries and emits link counts and a
   spanning forest, never the individual pairs.

Shingles are compared by 64-bit hashes and whole sets by 128-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    max_by,
    min_by,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from aislerank.functions.arrays import to_contiguous_array, list_lengths, to_numpy
from aislerank.llm.components import smallest_reachable, union_edges
from aislerank.llm.corpus import (
    DOCUMENT_KEY,
    select_keyed_texts,
    limit_arrow_batch_size,
)
from aislerank.llm.set_trie import SetTrie
from aislerank.llm.words import (
    SPLIT_ON_WHITESPACE,
    Words,
    to_list_array,
    distinct_per_run,
    counts_to_offsets,
    slices,
)
from aislerank.operators.combining import skew_join, union_tables
from aislerank.session import create_iterative_session, get_parallelism
from aislerank.sources.scratch import WorkTable

# Target number of shingles in each part of a family. A cell holds two parts.
PART_SHINGLES = 1 << 20
# Per-set overhead added to the shingle count, which bounds the number of short sets in a part.
_SET_WEIGHT = 256
_MAX_HASH = 2**63 - 1
# The top byte of a token encodes its shingle's frequency on a log2 scale, with four buckets per doubling.
_HASH_BITS = 55
_STEPS_PER_DOUBLING = 4


def _shingle_sets(width: int, up_to: int = _MAX_HASH) -> Column:
    """Return the ``size`` and ``digest`` of a text's set, and its ``shingles`` whose hash is at most ``up_to``."""

    def shingle_slice(texts: pa.Array) -> pa.Array:
        counts, hashes = Words(texts, SPLIT_ON_WHITESPACE).shingles(width)
        sizes, shingles = distinct_per_run(counts, hashes.view(np.int64))
        offsets = counts_to_offsets(sizes)
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets.tolist())
        ]
        mask = shingles <= up_to
        lists = to_list_array(np.diff(counts_to_offsets(mask)[offsets]), shingles[mask])
        return pa.StructArray.from_arrays(
            [sizes, pa.array(digests, "binary"), lists], ["size", "digest", "shingles"]
        )

    @arrow_udf("size bigint, digest binary, shingles array<bigint>")
    def shingle_sets(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([shingle_slice(chunk) for chunk in slices(texts)])

    return shingle_sets("text")


def _min_overlap(percent: int) -> Column:
    """Return the minimum number of shingles a set must share with another set to match it."""
    return expr(f"({percent} * size + 99) div 100")


def _build_set_profiles(sampled_sets: DataFrame) -> DataFrame:
    """Return each document's ``size``, ``digest``, ``text_key`` and count of provably unique (``private``) shingles."""
    by_shingle = sampled_sets.select(
        "doc_id", explode("shingles").alias("shingle")
    ).groupBy("shingle")
    unique = by_shingle.agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("holders")
    ).filter(col("holders") == 1)
    largest_set = F.max(struct("size", "digest", "text_key")).alias("set")
    documents = sampled_sets.groupBy("doc_id").agg(
        largest_set, count("*").alias("rows")
    )
    with_counts = documents.join(
        unique.groupBy("doc_id").count().hint("shuffle_hash"), "doc_id", "left"
    )
    # If several rows share an id, the unique shingles may belong to any of them.
    unique_count = coalesce(when(col("rows") == 1, col("count")), lit(0))
    return with_counts.select("doc_id", "set.*", unique_count.alias("private"))


def _order_tokens_by_frequency(sets: DataFrame, percent: int) -> DataFrame:
    """Encode each set as ascending ``tokens``: the shingles it shares with any other set, rarest first."""
    postings = sets.select("doc_id", explode("shingles").alias("shingle"))
    frequency = floor(log2("count") * _STEPS_PER_DOUBLING).alias("frequency")
    shared_shingles = (
        postings.groupBy("shingle")
        .count()
        .filter(col("count") > 1)
        .select("shingle", frequency)
    )
    token = shiftleft("frequency", _HASH_BITS) + shiftrightunsigned(
        "shingle", 64 - _HASH_BITS
    )
    by_doc = skew_join(
        postings, shared_shingles.hint("shuffle_hash"), "shingle"
    ).groupBy("doc_id")
    sorted_tokens = by_doc.agg(sort_array(collect_list(token)).alias("tokens"))
    token_sets = sorted_tokens.join(
        sets.drop("shingles").hint("shuffle_hash"), "doc_id"
    )
    return token_sets.filter(F.size("tokens") >= _min_overlap(percent))


def _route_sets(token_sets: DataFrame, percent: int) -> DataFrame:
    """Route each set to its own family, where it is ``stored``, and to the earlier families that it probes.

    A set's family is the token of its prefix that occurs in the most prefixes. A cluster of similar sets, or of sets
    sharing a common passage, therefore lands in one family instead of probing each other pairwise.
    """
    prefix = F.slice(
        "tokens", 1, (F.size("tokens") - _min_overlap(percent) + 1).cast("int")
    )
    postings = token_sets.select("doc_id", "size", explode(prefix).alias("token"))
    shared_postings = skew_join(
        postings, postings.groupBy("token").count().filter(col("count") > 1), "token"
    )
    home_family = max_by("token", struct("count", -col("token"))).over(
        Window.partitionBy("doc_id")
    )
    assignments = shared_postings.select(
        "doc_id", "size", "token", home_family.alias("home")
    )
    size_bounds = assignments.groupBy("token", col("home").alias("family")).agg(
        F.min("size").alias("smallest"), F.max("size").alias("largest")
    )
    size = col("size")
    length_filter = (100 * size >= percent * col("smallest")) & (
        100 * col("largest") >= percent * size
    )
    routes = skew_join(assignments, size_bounds, "token").filter(
        (col("family") <= col("home")) & length_filter
    )
    return routes.select(
        "doc_id", "size", "family", (col("family") == col("home")).alias("stored")
    ).distinct()


def _cells(routes: DataFrame, token_sets: DataFrame, part_shingles: int) -> DataFrame:
    """Hash-partition each family into parts, and replicate each set to every cell (pair of parts) with its part."""
    num_parts = ceil(F.sum(col("size") + _SET_WEIGHT) / part_shingles)
    families = (
        routes.groupBy("family")
        .agg(num_parts.alias("parts"), count("*").alias("sets"))
        .filter("sets > 1")
    )
    routed_sets = skew_join(routes.drop("size"), families, "family").join(
        token_sets.hint("shuffle_hash"), "doc_id"
    )
    replicated = routed_sets.withColumn(
        "part", pmod(xxhash64("doc_id"), "parts")
    ).withColumn("other", explode(sequence(lit(0), col("parts") - 1)))
    cell_key = least("part", "other").alias("low"), greatest("part", "other").alias(
        "high"
    )
    return replicated.select(
        "family", *cell_key, "part", "stored", "doc_id", "copies", "size", "tokens"
    )


def _iter_build_probe_rows(
    parts: np.ndarray, stored: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the build-side and probe-side row masks of a cell. Two probe-only rows are never compared."""
    in_first_part = parts == parts.min()
    yield stored & in_first_part, ~in_first_part
    yield stored & ~in_first_part, in_first_part & ~stored


def _links_in_cell(cell: pa.Table, is_diagonal: bool, percent: int) -> pa.Table:
    """For each linked set in a cell, return its number of linked documents and an ``anchor`` in its component."""
    cell = cell.sort_by("doc_id")
    parts, stored, copies, sizes = (
        to_numpy(cell[name]) for name in ("part", "stored", "copies", "size")
    )
    vocabulary, tokens = np.unique(
        to_numpy(to_contiguous_array(cell["tokens"]).flatten()), return_inverse=True
    )
    sets = np.split(tokens, counts_to_offsets(list_lengths(cell["tokens"]))[1:-1])
    roots = np.arange(len(cell))
    links = np.zeros(len(cell), np.int64)
    for masks in (
        [(stored, np.ones_like(stored))]
        if is_diagonal
        else _iter_build_probe_rows(parts, stored)
    ):
        build_rows, probe_rows = map(np.flatnonzero, masks)
        if not len(build_rows) or not len(probe_rows):
            continue
        trie = SetTrie(
            [sets[row] for row in build_rows], sizes[build_rows], len(vocabulary)
        )
        for build_index, probe_indices in trie.similar(
            [sets[row] for row in probe_rows], sizes[probe_rows], percent
        ):
            row, matches = build_rows[build_index], probe_rows[probe_indices]
            if is_diagonal:
                matches = matches[~stored[matches] | (matches > row)]
            links[row] += copies[matches].sum()
            links[matches] += copies[row]
            union_edges(roots, row, matches)
    return pa.table(
        {"doc_id": cell["doc_id"], "anchor": cell["doc_id"].take(roots), "links": links}
    ).filter(links > 0)


def _find_links(cells: DataFrame, percent: int) -> DataFrame:
    def process_cell(key: tuple, cell: pa.Table) -> pa.Table:
        return _links_in_cell(cell, key[1] == key[2], percent)

    key_cols = ["family", "low", "high"]
    id_type = dict(cells.dtypes)["doc_id"]
    groups = cells.repartition(get_parallelism(cells.sparkSession), *key_cols).groupBy(
        *key_cols
    )
    return groups.applyInArrow(
        process_cell, f"doc_id {id_type}, anchor {id_type}, links bigint"
    )


def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    part_shingles: int = PART_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest reachable id) and ``n_links`` per document.

    Text is split on ASCII whitespace, and A-Z is lowercased. A document's set holds its distinct shingles of ``width``
    words; a shorter text is a single shingle. Two documents are linked when their intersection is at least ``percent``
    percent of their union, so the threshold is inclusive.

    Null or blank text has an empty set and no links. Rows with a null id are dropped. Rows with the same id count as
    one document, using the largest of their sets. Empty input gives an empty result.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "Shingles need at least one word, and the similarity must be from 1 to 100 per cent"
        )
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    iterative_spark = create_iterative_session(spark)
    texts = select_keyed_texts(docs).filter(col("doc_id").isNotNull())

    # Counting only the lowest hashes across all documents finds enough unique shingles to prune most unmatched sets.
    # Any set that is not pruned simply continues to the exact stages.
    sample_percent = min(100, (100 - percent) * 3 // 2 + 1)
    sampled_set = _shingle_sets(width, up_to=2**64 * sample_percent // 100 - 2**63 - 1)
    samples = WorkTable(
        texts.withColumn("set", sampled_set).select(*DOCUMENT_KEY, "set.*"),
        reader=iterative_spark,
    )
    profiles = samples.then(_build_set_profiles(samples.rows))
    by_set = profiles.rows.filter(col("size") > 0).groupBy("digest", "size")
    representative = F.min("doc_id").alias("doc_id"), min_by(
        "text_key", "doc_id"
    ).alias("text_key")
    classes = WorkTable(
        by_set.agg(
            *representative,
            count("*").alias("copies"),
            F.max("private").alias("private"),
        )
    )

    candidates = classes.rows.filter(
        col("size") - col("private") >= _min_overlap(percent)
    )
    with_texts = candidates.hint("shuffle_hash").join(texts, DOCUMENT_KEY).distinct()
    sets = WorkTable(
        with_texts.select(
            "doc_id",
            "copies",
            "size",
            _shingle_sets(width)["shingles"].alias("shingles"),
        )
    )
    token_sets = sets.then(_order_tokens_by_frequency(sets.rows, percent))
    routes = WorkTable(_route_sets(token_sets.rows, percent))
    links = routes.then(
        _find_links(_cells(routes.rows, token_sets.rows, part_shingles), percent)
    )
    token_sets.drop()

    components = smallest_reachable(links.rows.select("doc_id", "anchor"), "doc_id")
    by_class = union_tables(links.rows, components).groupBy("doc_id")
    link_totals = by_class.agg(
        F.max("component_id").alias("component_id"), F.sum("links").alias("links")
    )
    class_results = classes.rows.join(link_totals, "doc_id", "left").select(
        "digest",
        coalesce("component_id", "doc_id").alias("component_id"),
        (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
    )
    result = skew_join(profiles.rows, class_results, "digest", "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("component_id", "doc_id").alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )
    result_table = WorkTable(result, reader=spark)
    for table in (profiles, classes, links):
        table.drop()
    return result_table.rows


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the rows of the document with the smallest id in each ``jaccard_join`` component, with all columns.

    Documents with no words have no links and are all kept, as are rows with a null id. Rows with the same id and
    text are deduplicated.
    """
    components = jaccard_join(docs, width, percent)
    duplicate_ids = components.filter(col("doc_id") != col("component_id")).select(
        "doc_id"
    )
    retained = docs.filter(col("doc_id").isNotNull()).join(
        duplicate_ids.hint("shuffle_hash"), "doc_id", "left_anti"
    )
    return docs.filter(col("doc_id").isNull()).unionByName(
        retained.dropDuplicates(["doc_id", "text"])
    )
