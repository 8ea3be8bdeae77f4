"""Arrow and NumPy work inside tasks, in portions small enough to bound a worker's memory."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CHUNK_BYTES = 4 << 20
# What a row costs besides its text, so that a portion of short texts has a bounded number of rows.
_ROW_OVERHEAD_BYTES = 2048
_SUM_BLOCK_SIZE = 2048


def chunk_slices(sizes: np.ndarray, budget: int) -> list[slice]:
    """Cut a sequence into runs that exceed ``budget`` by less than their last item."""
    run = (np.cumsum(sizes) - sizes) // budget
    starts = np.flatnonzero(np.diff(run, prepend=-1)).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(sizes)])]


def iter_text_chunks(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Whole texts, a few megabytes at a time."""
    for texts in batches:
        for part in chunk_slices(
            pc.binary_length(texts).to_numpy() + _ROW_OVERHEAD_BYTES, _CHUNK_BYTES
        ):
            yield texts[part]


def text_udf(
    process: Callable[[Iterator[pa.Array]], Iterable[pa.Array]], returns: str
) -> Callable[[Column], Column]:
    """A column function over non-null texts; ``process`` gives one array for each portion."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from process(iter_text_chunks(batches))

    # The mark keeps the optimiser from copying the call into every filter on its result.
    return F.arrow_udf(apply, returns).asNondeterministic()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words, and for each running word its index among them and its text's index."""
    lists = pc.ascii_split_whitespace(texts)
    parts = lists.flatten()
    is_word = pc.not_equal(pc.binary_length(parts), 0)
    words = parts.filter(is_word).dictionary_encode()
    owners = pc.list_parent_indices(lists).filter(is_word)
    return words.dictionary, words.indices.to_numpy(), owners.to_numpy()


def to_utf8_bytes(texts: pa.Array) -> np.ndarray:
    """The texts as `bytes` objects."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def to_list_array(values: np.ndarray | pa.Array, lengths: Iterable[int]) -> pa.Array:
    """Consecutive runs of ``values`` as an array of lists."""
    return pa.ListArray.from_arrays(np.cumsum([0, *lengths], dtype=np.int32), values)


def sum_over_partitions(
    rows: DataFrame,
    terms_of: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    size: int,
) -> np.ndarray:
    """The sum of the flat arrays that ``terms_of`` gives for all batches of ``rows``.

    Each task adds up its own terms. Their sums are cut into blocks, which are added up by other
    tasks, so one array comes back however many partitions there are.
    """

    def blocks_of(total: np.ndarray) -> Iterator[pa.RecordBatch]:
        starts = [
            at
            for at in range(0, size, _SUM_BLOCK_SIZE)
            if total[at : at + _SUM_BLOCK_SIZE].any()
        ]
        if starts:
            values = [total[at : at + _SUM_BLOCK_SIZE] for at in starts]
            yield pa.record_batch({"start": starts, "values": values})

    def add_blocks(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(size)
        for batch in batches:
            for at, block in zip(batch["start"].to_pylist(), batch["values"]):
                total[at : at + _SUM_BLOCK_SIZE] += block.values.to_numpy()
        return total

    def add_terms(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        return sum(
            (term for batch in batches for term in terms_of(batch)), np.zeros(size)
        )

    schema = "start long, values array<double>"
    sums = (
        rows.mapInArrow(lambda batches: blocks_of(add_terms(batches)), schema)
        .repartition("start")
        .mapInArrow(lambda batches: blocks_of(add_blocks(batches)), schema)
    )
    return add_blocks(sums.toArrow().to_batches())
