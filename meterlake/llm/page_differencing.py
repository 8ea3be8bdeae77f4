"""Extract the main text of web pages by diffing each page against its nearest neighbour by URL.

Pages with similar URL paths share a template, so the lines they have in common are boilerplate.
Two cases cannot be resolved by a diff and are classified from the markup instead: adverts, menus
and comments that differ on every page, and passages that two articles share.

Pages are paired using only their line hashes, range-partitioned by host and path, so a large host
is spread over many tasks. The lines are shuffled once, and the HTML is never shuffled.
"""

import json
import zlib
from collections.abc import Callable
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from meterlake.llm.batches import text_udf
from meterlake.llm.expressions import sanitize_text
from meterlake.llm.html_lines import Lines, extract_candidate_lines
from meterlake.llm.ordered import with_adjacent_rows
from meterlake.llm.rows import pack_row, unpack_row
from meterlake.llm.urls import extract_host, extract_path
from meterlake.operators.joins import left_join_null_safe

_RESULT_TYPE = pa.struct({"text": pa.string(), "n_template_lines": pa.int32()})


def _lcs_lengths(lines: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Return the longest common subsequence length of ``lines`` and each prefix of ``other``."""
    lengths = np.zeros(len(other) + 1, np.int32)
    for line in lines:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (other == line))
        )
    return lengths


def lcs_line_mask(lines: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Return a mask of the lines in a longest common subsequence (Hirschberg, linear space)."""
    mask = np.isin(lines, other)
    lines = lines[mask]
    if len(lines) > 1 and not np.array_equal(
        lines, other := other[np.isin(other, lines)]
    ):
        upper, lower = np.array_split(lines, 2)
        lengths = (
            _lcs_lengths(upper, other) + _lcs_lengths(lower[::-1], other[::-1])[::-1]
        )
        split = lengths.argmax()
        half_masks = lcs_line_mask(upper, other[:split]), lcs_line_mask(
            lower, other[split:]
        )
        mask[np.flatnonzero(mask)] = np.concatenate(half_masks)
    return mask


def _line_hashes(lines: Lines) -> np.ndarray:
    return np.array(
        [xxh64_intdigest(text.encode()) for text, _ in lines], np.uint64
    ).view(np.int64)


def _remove_template_lines(
    lines: Lines, path: str, neighbours: list[dict], copy_share: float
) -> list[str]:
    """Return the lines left after diffing against the nearest non-duplicate neighbour."""
    hashes = _line_hashes(lines)
    lengths = np.array([len(text) for text, _ in lines])
    neighbours.sort(key=lambda other: -len(commonprefix([path, other["path"]])))
    for neighbour in neighbours:
        shared_mask = lcs_line_mask(hashes, np.array(neighbour["hashes"], np.int64))
        if lengths[shared_mask].sum() < copy_share * lengths.sum():
            return [
                text
                for (text, is_article), is_shared in zip(lines, shared_mask)
                if is_article or not is_shared
            ]
    return [text for text, _ in lines]


def _map_candidate_lines(
    convert: Callable[[Lines], object], return_type: str
) -> Column:
    """Apply ``convert`` to the candidate lines extracted from each page's ``html``."""

    def parse_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [convert(extract_candidate_lines(html)) for html in batch.to_pylist()]
        )

    return text_udf(lambda batches: map(parse_batch, batches), return_type)(
        sanitize_text("html")
    )


def _compress_lines(lines: Lines) -> bytes:
    # Spark's default shuffle codec compresses prose poorly.
    return zlib.compress(json.dumps(lines, ensure_ascii=False).encode(), level=1)


def _adjacent_page_hashes(pages: DataFrame, key_columns: list[Column]) -> DataFrame:
    """For each host and path, return the line hashes of the previous and next path on that host."""
    page_hashes = (
        pages.select(
            *key_columns,
            _map_candidate_lines(_line_hashes, "array<long>").alias("hashes"),
        )
        .filter((F.col("host") != "") & (F.size("hashes") > 0))
        .groupBy("host", "path")
        .agg(F.min("hashes").alias("hashes"))
    )
    same_host = F.filter(
        F.array("previous", "following"), lambda other: other.host == F.col("host")
    )
    adjacent = with_adjacent_rows(page_hashes, ["host", "path"])
    return adjacent.select("host", "path", same_host.alias("neighbours"))


def extract_main_text(pages: DataFrame, *, copy_share: float = 0.9) -> DataFrame:
    """Replace the ``html`` of each ``url`` with its main ``text`` and ``n_template_lines``.

    A page's neighbours are the two adjacent paths on the same host. The nearest has the longer
    common prefix, with ties going to the earlier path. Lines in the longest common subsequence with
    that page are removed, except running text inside an ``article`` element. A neighbour containing
    at least ``copy_share`` of the page's text is treated as a duplicate, and the other is tried.
    Pages with the same path are never compared, and one of them represents all as a neighbour.

    Character references are decoded, whitespace is collapsed, and lines are joined with a space.
    Null or empty HTML yields empty text. A page without a usable URL or a neighbour is filtered by
    its markup only. Duplicate rows get identical text, and empty input yields empty output.
    """

    def extract_page_text(
        lines: bytes, path: str, neighbours: list[dict] | None
    ) -> tuple[str, int]:
        candidates = json.loads(zlib.decompress(lines))
        content_lines = _remove_template_lines(
            candidates, path, neighbours or [], copy_share
        )
        return " ".join(content_lines), len(candidates) - len(content_lines)

    @F.arrow_udf("text string, n_template_lines int")
    def diff_pages(batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(**page.as_py()) for page in batch], _RESULT_TYPE
        )

    key_columns = [
        extract_host(sanitize_text("url")).alias("host"),
        extract_path(sanitize_text("url")).alias("path"),
    ]
    passthrough = pack_row().dropFields("html").alias("row")
    parsed = pages.select(
        passthrough,
        *key_columns,
        _map_candidate_lines(_compress_lines, "binary").alias("lines"),
    )
    paired = left_join_null_safe(
        parsed, _adjacent_page_hashes(pages, key_columns), "host", "path"
    )
    extracted = paired.withColumn(
        "found", diff_pages(F.struct("lines", "path", "neighbours"))
    )
    return unpack_row(
        extracted, {name: F.col("found")[name] for name in _RESULT_TYPE.names}
    )
