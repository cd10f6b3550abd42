"""Extract the main text of web pages by diffing each page against the pages with the nearest URLs.

Pages with adjacent paths on the same host tend to share a template. Each page is paired with its four nearest neighbors
in path order, its text lines are aligned with each neighbor's by longest common subsequence (LCS), and lines shared by
at least half of the neighbors are removed. Three rules guard against removing too little or too much:

- Ads, comments and many menus vary between pages, and some hosts have only one page. Lines that the markup identifies
  as boilerplate are therefore also removed, as are lines outside an `article` or `main` element if the page has one.
- Articles quote each other, so a line inside such an element is removed only if all four neighbors share it.
- A neighbor that shares every content line is a duplicate rather than a template sample, and is excluded from voting.
  Template removal never empties a page.

Null or empty HTML yields empty text. A page whose URL is null or lacks a host has no neighbors. If several pages share
a URL, one is selected by hash to represent it as a neighbor. Every input row produces an output row regardless of its
`page_id`. Other columns are ignored, and empty input returns no rows.
"""

from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    asc,
    coalesce,
    col,
    desc,
    explode,
    lag,
    length,
    lit,
    min_by,
    sequence,
    size,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from custweave.llm.alignment import find_lcs_indices
from custweave.llm.arrays import iter_text_chunks, iter_text_slices
from custweave.llm.corpus import read_pages, utf8_bytes
from custweave.llm.html_lines import Line, Region, extract_text_lines
from custweave.llm.joins import join_sparse_lookup, join_salted
from custweave.llm.steps import TempTableScope, materialize_result
from custweave.llm.urls import parse_url_parts
from custweave.operators.aggregates import union_by_name, top_n_per_key
from custweave.operators.sizing import repartition_small_scan

NUM_NEIGHBOR_PAGES = 4
_CHUNK_BYTES = 4 << 20
_OUTLINE_SCHEMA = "page long, host string, path string, lines array<long>, content array<int>, declared boolean"


def _read(html: bytes) -> tuple[list[Line], list[int], bool]:
    """Return a page's lines, the indices of candidate content lines, and whether the markup tags them as content."""
    lines = extract_text_lines(html.decode(errors="replace"))
    region = max(
        (line.region for line in lines if line.region != Region.FURNITURE),
        default=Region.UNMARKED,
    )
    return (
        lines,
        [index for index, line in enumerate(lines) if line.region == region],
        region != Region.UNMARKED,
    )


def _extract_outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
        pages, content_indices, has_content_markup = zip(
            *map(_read, chunk["text"].to_pylist())
        )
        line_hashes = [
            [xxh3_64_intdigest(line.text.encode()) >> 1 for line in lines]
            for lines in pages
        ]
        yield pa.record_batch(
            {
                **{name: chunk[name] for name in ("page", "host", "path")},
                "lines": pa.array(line_hashes, pa.list_(pa.int64())),
                "content": pa.array(content_indices, pa.list_(pa.int32())),
                "declared": pa.array(has_content_markup),
            }
        )


def _find_aligned_lines(lines: list[int], neighbor_lines: list[int]) -> set[int]:
    common = set(lines).intersection(neighbor_lines)
    common_indices = [index for index, line in enumerate(lines) if line in common]
    lcs_indices = find_lcs_indices(
        [lines[index] for index in common_indices],
        [line for line in neighbor_lines if line in common],
    )
    return {common_indices[position] for position in lcs_indices}


def find_template_lines(
    lines: list[int],
    content_indices: list[int],
    has_content_markup: bool,
    neighbors: list[list[int]],
) -> list[int]:
    """Return the subset of `content_indices` that are template lines, based on the neighboring pages' lines."""
    alignments = (_find_aligned_lines(lines, neighbor) for neighbor in neighbors)
    template_samples = [
        shared for shared in alignments if not shared.issuperset(content_indices)
    ]
    votes = Counter(index for shared in template_samples for index in shared)
    min_votes = (
        NUM_NEIGHBOR_PAGES if has_content_markup else max(1, len(template_samples) / 2)
    )
    template_indices = [index for index in content_indices if votes[index] >= min_votes]
    return template_indices if len(template_indices) < len(content_indices) else []


def _detect_template_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = zip(
            batch["lines"], batch["content"], batch["declared"], batch["partners"]
        )
        template_indices = [
            find_template_lines(*(value.as_py() for value in page)) for page in pages
        ]
        yield pa.record_batch(
            {
                "page": batch["page"],
                "deleted": pa.array(template_indices, pa.list_(pa.int32())),
            }
        )


def _find_neighbor_pages(scope: TempTableScope, outlines: DataFrame) -> DataFrame:
    """Return, for each `host` and `path`, the line hashes of the pages at the nearest other paths.

    Paths are range-partitioned so that a host of any size can be sorted. Each partition is padded with boundary rows
    from nearby partitions, so the result does not depend on where the partition boundaries fall.
    """
    url_keys = ["host", "path"]
    paths = outlines.groupBy(*url_keys).agg(min_by("lines", "page").alias("lines"))
    partitioned = scope.store(
        paths.repartitionByRange(*url_keys).withColumn("block", spark_partition_id())
    )

    def replicate_boundary_rows(
        sort_order: Callable[[str], Column], direction: int
    ) -> DataFrame:
        boundary_rows = top_n_per_key(
            partitioned,
            ["block"],
            list(map(sort_order, url_keys)),
            NUM_NEIGHBOR_PAGES,
            "from_end",
        )
        distance = explode(sequence(lit(1), NUM_NEIGHBOR_PAGES + 1 - col("from_end")))
        return boundary_rows.withColumn("lent_by", distance).withColumn(
            "block", col("block") + direction * col("lent_by")
        )

    def get_neighbor_lines(offset: int) -> Column:
        neighbor = lag(struct("host", "lines"), offset).over(
            Window.partitionBy("block").orderBy(*url_keys)
        )
        return when(neighbor["host"] == col("host"), neighbor["lines"])

    neighbors_by_distance = array(
        *(
            get_neighbor_lines(sign * step)
            for step in range(1, NUM_NEIGHBOR_PAGES + 1)
            for sign in (1, -1)
        )
    )
    padded = union_by_name(
        partitioned, replicate_boundary_rows(asc, -1), replicate_boundary_rows(desc, 1)
    )
    with_neighbors = padded.withColumn(
        "partners", F.slice(array_compact(neighbors_by_distance), 1, NUM_NEIGHBOR_PAGES)
    )
    return with_neighbors.filter(col("lent_by").isNull()).select(*url_keys, "partners")


def _render_text(html: pa.Array, deleted: pa.Array) -> pa.Array:
    def render_page(page: bytes, template_indices: list[int] | None) -> str:
        lines, content_indices, _ = _read(page)
        return "\n\n".join(
            lines[index].text
            for index in sorted(set(content_indices).difference(template_indices or ()))
        )

    chunks = (
        (html[rows].to_pylist(), deleted[rows].to_pylist())
        for rows in iter_text_slices(html, _CHUNK_BYTES)
    )
    return pa.concat_arrays(
        [pa.array(map(render_page, *chunk), pa.string()) for chunk in chunks]
    )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return `page_id`, `url`, `text` and `n_template_lines` for each input row of `page_id`, `url` and `html`.

    `text` contains the remaining blocks in page order, separated by blank lines. Pages are compared by line hashes, so
    HTML is shuffled only for pages with template lines, and only if the table of those lines is too large to broadcast.
    """
    keyed = repartition_small_scan(
        pages.select("page_id", "url", "html"), "page_id"
    ).select(
        "page_id",
        "url",
        xxhash64("url", utf8_bytes("html")).alias("page"),
        utf8_bytes("html").alias("text"),
    )
    _, host, path = parse_url_parts(col("url"))
    with TempTableScope() as scope:
        outlines = keyed.select(
            "page", host.alias("host"), path.alias("path"), "text"
        ).mapInArrow(_extract_outlines, _OUTLINE_SCHEMA)
        outlines = scope.store(
            outlines.filter((col("host") != "") & (size("lines") > 0))
        )
        with_neighbors = join_salted(
            outlines, _find_neighbor_pages(scope, outlines), ["host", "path"], "inner"
        )
        diffs = with_neighbors.mapInArrow(
            _detect_template_batches, "page long, deleted array<int>"
        )
        template_lines = materialize_result(
            diffs.filter(size("deleted") > 0).distinct()
        )
    return join_sparse_lookup(keyed, template_lines, ["page"], "left").select(
        "page_id",
        "url",
        arrow_udf(_render_text, "string")("text", "deleted").alias("text"),
        size(coalesce("deleted", array())).alias("n_template_lines"),
    )


def query_main_text(spark: SparkSession, tables: str) -> DataFrame:
    """Return the main content of each page as plain text."""
    n_chars = length("text").cast("long").alias("n_chars")
    return extract_main_text(read_pages(spark, tables)).select(
        "page_id", "url", "text", n_chars, "n_template_lines"
    )
