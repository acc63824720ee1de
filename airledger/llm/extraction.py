"""Extract the main text of web pages by diffing each page against pages with neighbouring URLs.

Pages on the same host that are adjacent in path order nearly always share a template. Lines in
their longest common subsequence are removed as boilerplate, regardless of markup. Diffing cannot
distinguish the article from other content that varies between pages, such as rotating ads and
reader comments, so that content is identified by its markup.
"""

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    col,
    concat_ws,
    explode,
    get,
    lead,
    length,
    lower,
    md5,
    monotonically_increasing_id,
    regexp_extract,
    sequence,
    spark_partition_id,
    unhex,
)

from airledger.llm.alignment import find_lcs_indices
from airledger.llm.arrays import lengths_to_offsets
from airledger.llm.frames import (
    array_literal,
    bisect_right_expr,
    apply_text_udf,
    unused_column_name,
    materialize_and_release_shuffles,
    with_struct_fields,
)
from airledger.llm.markup import ARTICLE, FURNITURE, UNMARKED, extract_visible_lines

_HOST_AND_PATH = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#]*@)?([^/?#:]*)[^/?#]*([^#]*)"
)


def extract_main_text(
    pages_df: DataFrame, window_radius: int = 4, min_article_witnesses: int = 4
) -> DataFrame:
    """Replace `html` with a `text` column holding each page's newline-separated main text blocks.

    Each page is compared with its reference pages ("witnesses"): the `window_radius` pages on each
    side of it in `url` path order on the same host, excluding duplicates that contain all of its
    content. A line is removed as boilerplate if it aligns with at least half of the witnesses.
    Inside an <article> it must align with all of them, and there must be at least
    `min_article_witnesses`, so a passage that two articles happen to quote is preserved. Of the
    remaining lines, those in articles are kept, falling back to those in <main>, then to all lines
    outside menus, ads and similar elements. `n_witnesses` and `n_shared_lines` report the number
    of witnesses and the number of lines removed by the comparison.

    Null or empty HTML yields empty text. A page with no host, or the only page on its host, is
    extracted using markup alone. Duplicate rows count as one page and get identical results, and
    ties on path are broken by a hash. Pages are never truncated, and a host does not need to fit in
    one task: neighbours exchange only line hashes, and each page is shuffled once, compressed.
    """
    key_col, alignments_col, compressed_col = (
        unused_column_name(pages_df, name) for name in ("key", "nearby", "packed")
    )
    page_key = unhex(md5(concat_ws(" ", length("url"), "url", "html")))
    align_udf = arrow_udf(_align_with_neighbours, "array<array<int>>")
    neighbours_df = _find_neighbour_pages(pages_df, page_key, window_radius)
    alignments_df = materialize_and_release_shuffles(
        neighbours_df.select("key", align_udf("lines", "nearby")).toDF(
            key_col, alignments_col
        )
    )

    def extract_batch(compressed_html: pa.Array, alignments: pa.Array) -> pa.Array:
        htmls = (
            zstandard.decompress(page.as_py()).decode() for page in compressed_html
        )
        page_alignments = (row.as_py() or [] for row in alignments)
        fields = {
            "text": pa.string(),
            "n_witnesses": pa.int32(),
            "n_shared_lines": pa.int32(),
        }
        results = [
            _remove_boilerplate(*pair, min_article_witnesses)
            for pair in zip(htmls, page_alignments)
        ]
        return pa.array(results, pa.struct(fields))

    schema = "text string, n_witnesses int, n_shared_lines int"
    extract_udf = arrow_udf(extract_batch, schema).asNondeterministic()
    compressed_html = apply_text_udf(_compress, "binary", column="html")
    keyed_df = pages_df.withColumns(
        {key_col: page_key, compressed_col: compressed_html}
    ).drop("html")
    extracted_df = with_struct_fields(
        keyed_df.join(alignments_df, key_col, "left"),
        extract_udf(compressed_col, alignments_col),
    )
    return extracted_df.drop(key_col, alignments_col, compressed_col)


def _find_neighbour_pages(
    pages_df: DataFrame, page_key: Column, window_radius: int
) -> DataFrame:
    """Return each distinct page's key, line hashes (`lines`) and neighbours' hashes (`nearby`).

    Pages are range-partitioned, so a large host can span partitions. Pages near a boundary are
    replicated to neighbouring partitions, making the result independent of partition boundaries.
    """
    host, path = (regexp_extract("url", _HOST_AND_PATH, group) for group in (1, 2))
    line_hashes_df = pages_df.filter((host != "") & (col("html") != "")).select(
        lower(host).alias("host"),
        path.alias("path"),
        page_key.alias("key"),
        apply_text_udf(_hash_page_lines, "array<long>", column="html").alias("lines"),
    )
    sorted_df = materialize_and_release_shuffles(line_hashes_df.distinct()).orderBy(
        "host", "path", "key"
    )
    id_cols = {"home": spark_partition_id(), "place": monotonically_increasing_id()}
    partitioned_df = materialize_and_release_shuffles(sorted_df.withColumns(id_cols))

    # Collect one row per partition to compute each partition's offset in the global sort order.
    partition_stats = (
        partitioned_df.groupBy("home").agg(F.count("*"), F.min("place")).collect()
    )
    row_counts, min_ids = np.zeros(
        (2, 1 + max((row.home for row in partition_stats), default=0)), np.int64
    )
    for partition_id, row_count, min_id in partition_stats:
        row_counts[partition_id], min_ids[partition_id] = row_count, min_id
    partition_starts = lengths_to_offsets(row_counts)[:-1]
    global_rank = col("place") + get(
        array_literal((partition_starts - min_ids).tolist(), "long"), "home"
    )
    boundaries = array_literal(partition_starts[1:].tolist(), "long")
    partition_range = (
        bisect_right_expr(boundaries, global_rank + offset, len(partition_starts))
        for offset in (-window_radius, window_radius)
    )

    window = Window.partitionBy("range", "host").orderBy("place")
    offsets = [offset for offset in range(-window_radius, window_radius + 1) if offset]
    neighbour_hashes = array_compact(
        array(*(lead("lines", offset).over(window) for offset in offsets))
    )
    return (
        partitioned_df.withColumn("range", explode(sequence(*partition_range)))
        .repartitionById(len(partition_starts), "range")
        .withColumn("nearby", neighbour_hashes)
        .filter("range = home")
    )


def _compress(htmls: pa.Array) -> pa.Array:
    compress = zstandard.ZstdCompressor(level=1).compress
    return pa.array([compress(html.as_buffer()) for html in htmls], pa.binary())


def _hash_page_lines(htmls: pa.Array) -> pa.Array:
    line_hashes = [
        _hash_lines(extract_visible_lines(html)) for html in htmls.to_pylist()
    ]
    return pa.array(line_hashes, pa.list_(pa.int64()))


def _hash_lines(lines: list[tuple[str, int]]) -> list[int]:
    return [xxhash.xxh3_64_intdigest(text.encode()) >> 1 for text, _ in lines]


def _align_with_neighbours(outlines: pa.Array, neighbours: pa.Array) -> pa.Array:
    """For each page and neighbour, return the indices of the page's lines in their LCS."""
    alignments = []
    for page, page_neighbours in zip(outlines, neighbours):
        page_hashes, *neighbour_hashes = (
            lines.values.to_numpy().tolist() for lines in (page, *page_neighbours)
        )
        alignments.append(
            [find_lcs_indices(page_hashes, hashes) for hashes in neighbour_hashes]
        )
    return pa.array(alignments, pa.list_(pa.list_(pa.int32())))


def _remove_boilerplate(
    html: str, alignments: list[list[int]], min_article_witnesses: int
) -> tuple[str, int, int]:
    lines = extract_visible_lines(html)
    content_indices = {i for i, (_, region) in enumerate(lines) if region != FURNITURE}
    witness_alignments = [
        indices for indices in alignments if not content_indices.issubset(indices)
    ]
    match_counts = [0] * len(lines)
    for indices in witness_alignments:
        for i in indices:
            match_counts[i] += 1
    default_threshold = max(len(witness_alignments) / 2, 1)
    article_threshold = max(len(witness_alignments), min_article_witnesses)
    unshared_lines = [
        (text, region)
        for (text, region), count in zip(lines, match_counts)
        if count < (article_threshold if region == ARTICLE else default_threshold)
    ]
    best_region = max([UNMARKED, *(region for _, region in unshared_lines)])
    text = "\n".join(text for text, region in unshared_lines if region == best_region)
    return text, len(witness_alignments), len(lines) - len(unshared_lines)
