"""Near-duplicate detection with SimHash (Charikar, "Similarity Estimation Techniques", 2002)."""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from meterlake.llm.batches import text_udf, to_utf8_bytes
from meterlake.llm.expressions import sanitize_text
from meterlake.llm.gray_index import link_fingerprints
from meterlake.llm.rows import content_key, fetch_rows
from meterlake.operators.components import connected_components
from meterlake.operators.joins import left_join_null_safe
from meterlake.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    # bytes.lower() and bytes.split() only handle ASCII letters and whitespace.
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def simhash_fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash fingerprint of a text as a long.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles. ASCII
    letters are lowercased, and repeated shingles count once per occurrence. A text shorter than
    ``shingle_words`` is treated as a single shingle, and a text with no words has fingerprint zero.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        buffer = b"".join(
            _compute_simhash(text, shingle_words) for text in to_utf8_bytes(texts)
        )
        return pa.array(np.frombuffer(buffer, np.int64))

    return text_udf(lambda batches: map(fingerprint_batch, batches), "long")(text)


def _group_representatives(members_df: DataFrame, max_distance: int) -> DataFrame:
    """Map each distinct ``fingerprint`` to its ``leader``, its component's minimum ``member``."""
    distinct_df = members_df.groupBy("fingerprint").agg(F.min("member").alias("member"))
    distinct_df = materialize(distinct_df, "fingerprints")
    components_df = connected_components(link_fingerprints(distinct_df, max_distance))
    grouped_df = distinct_df.join(
        components_df.toDF("fingerprint", "group"), "fingerprint", "left"
    )
    grouped_df = grouped_df.withColumn("group", F.coalesce("group", "fingerprint"))
    representatives_df = grouped_df.groupBy("group").agg(
        F.min("member").alias("leader")
    )
    return left_join_null_safe(grouped_df, representatives_df, "group").select(
        "fingerprint", "leader"
    )


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return only ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for each row.

    Documents are linked if the Hamming distance of their fingerprints is at most ``max_distance``,
    and ``component_id`` is the minimum ``doc_id`` in the connected component. Fingerprints are
    deduplicated first, so the number of exact duplicates does not affect linking.

    Null and empty texts have fingerprint zero and therefore form one group. Rows with a null id are
    linked like any other, and a group of only such rows has a null ``component_id``. Rows that
    share an id are each grouped by their own text. Empty input produces empty output.
    """
    fingerprint = simhash_fingerprint(sanitize_text(), shingle_words).alias(
        "fingerprint"
    )
    members_df = materialize(
        docs.select(F.col("doc_id").alias("member"), fingerprint), "simhash"
    )
    return left_join_null_safe(
        members_df, _group_representatives(members_df, max_distance), "fingerprint"
    ).select(
        F.col("member").alias("doc_id"),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.col("leader").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep exactly one unmodified row from each group found by `near_duplicate_groups`.

    The row with the minimum ``doc_id`` is kept. Null ids sort last, and ties are broken by a hash
    of the whole row.
    """
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", content_key())
    fingerprint = simhash_fingerprint(sanitize_text(), shingle_words)
    members_df = docs.select(sort_key.alias("member"), fingerprint.alias("fingerprint"))
    keys_df = (
        _group_representatives(members_df, max_distance)
        .select("leader.content_key")
        .distinct()
    )
    return fetch_rows(keys_df, docs).select("row.*")
