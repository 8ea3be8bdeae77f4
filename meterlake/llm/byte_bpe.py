"""Byte-level BPE over a corpus: encoding, decoding and incremental re-encoding of edited texts.

Each operation is a single pass with no shuffle. The vocabulary (about 1 MB) is broadcast. Rows are
processed independently, so duplicate rows get identical results and empty input gives empty output.
"""

import base64
import gc
import os
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.batches import to_list_array, chunk_slices, text_udf
from meterlake.llm.expressions import sanitize_text
from meterlake.llm.prefix_encoder import PrefixEncoder
from meterlake.llm.rows import pack_row, unpack_row

MULTILINGUAL_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
_CHUNK_TOKENS = 1 << 20

Ranks = Mapping[bytes, int]


def read_ranks(path: str | None = None) -> Ranks:
    """Read a local file of base64-encoded tokens and their ranks, one pair per line.

    Defaults to the multilingual vocabulary in the ``TOKENIZER_DIR`` directory.
    """
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS_FILE), "rb"
    ) as ranks_file:
        pairs = filter(None, map(bytes.split, ranks_file))
        ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("A byte-level vocabulary needs a token for every byte")
    return ranks


def _map_with_encoder(
    ranks: Ranks,
    func: Callable[[PrefixEncoder, pa.Array], pa.Array],
    chunks: Iterable[pa.Array],
) -> Iterator[pa.Array]:
    encoder = PrefixEncoder(ranks)
    for chunk in chunks:
        yield func(encoder, chunk)
    # The encoder and its caches form a reference cycle, and the worker is reused for other tasks.
    del encoder
    gc.collect()


def _encode(encoder: PrefixEncoder, texts: pa.Array) -> pa.Array:
    encoded = [encoder.encode(text) for text in texts.to_pylist()]
    return to_list_array(np.frombuffer(b"".join(encoded), np.int32), map(len, encoded))


def _build_token_table(ranks: Ranks) -> pa.Array:
    """Build a lookup table from token id to bytes, with a trailing null for unknown ids."""
    tokens_by_id = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 2)], pa.binary()
    )


def _decode(token_table: pa.Array, id_lists: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    unknown_id = len(token_table) - 1
    tokens = token_table.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
    return pc.binary_join(
        to_list_array(tokens, id_lists.value_lengths().fill_null(0).to_numpy()), b""
    )


def encode_texts(docs: DataFrame, ranks: Ranks) -> DataFrame:
    """Add ``token_ids`` for the full ``text``. Null or empty text produces an empty array.

    Special tokens are not supported: their strings are encoded as ordinary text.
    """
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(ranks)
    encode_udf = text_udf(
        lambda chunks: _map_with_encoder(broadcast_ranks.value, _encode, chunks),
        "array<int>",
    )
    return docs.withColumn("token_ids", encode_udf(sanitize_text()))


def decode_tokens(encoded_df: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column.

    A null array decodes to empty bytes. An array containing a null or unknown id decodes to null.
    """
    broadcast_ranks = encoded_df.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf("binary")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token_table = _build_token_table(broadcast_ranks.value)
        for id_lists in batches:
            for chunk_slice in chunk_slices(
                id_lists.value_lengths().fill_null(0).to_numpy(), _CHUNK_TOKENS
            ):
                yield _decode(token_table, id_lists[chunk_slice])

    return encoded_df.withColumn("decoded", decode_udf("token_ids"))


def encode_and_decode(docs: DataFrame, ranks: Ranks) -> DataFrame:
    """Combine `encode_texts` and `decode_tokens` in one UDF so the ids are serialized only once."""
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(ranks)

    def process_chunks(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token_table = _build_token_table(broadcast_ranks.value)
        for ids in _map_with_encoder(broadcast_ranks.value, _encode, chunks):
            yield pa.StructArray.from_arrays(
                [ids, _decode(token_table, ids)], ["token_ids", "decoded"]
            )

    round_trip = text_udf(process_chunks, "token_ids array<int>, decoded binary")(
        sanitize_text()
    )
    output_columns = {name: F.col("both")[name] for name in ("token_ids", "decoded")}
    return unpack_row(docs.select(pack_row(), round_trip.alias("both")), output_columns)


def _apply_edits(encoder: PrefixEncoder, edits: pa.Array) -> pa.Array:
    return pa.array(
        (encoder.edit(**edit.as_py()) for edit in edits), pa.list_(pa.int32())
    )


def edit_encoded_texts(encoded_df: DataFrame, ranks: Ranks) -> DataFrame:
    """Replace the code points in the range [``edit_start``, ``edit_end``) with ``replacement``.

    Updates ``text`` and ``token_ids``, re-encoding only the affected words. Offsets are zero-based
    and clamped to the bounds of the text. A null start defaults to the end of the text (an append),
    a null end defaults to the start offset, and a null replacement is treated as empty.
    """
    broadcast_ranks = encoded_df.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf("array<int>")
    def edit_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _map_with_encoder(broadcast_ranks.value, _apply_edits, batches)

    text = sanitize_text()
    replacement = sanitize_text("replacement")
    start = F.greatest(F.lit(0), F.least("edit_start", F.length(text))).cast("int")
    end = F.least(F.greatest("edit_end", start), F.length(text)).cast("int")
    edit_fields = {
        "text": text,
        "ids": F.col("token_ids"),
        "start": start,
        "end": end,
        "new": replacement,
    }
    return encoded_df.withColumns(
        {
            "token_ids": edit_udf(
                F.struct(*[value.alias(name) for name, value in edit_fields.items()])
            ),
            "text": F.concat(F.left(text, start), replacement, F.substr(text, end + 1)),
        }
    )
