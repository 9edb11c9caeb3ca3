"""Near-duplicate detection with SimHash: find texts whose 64-bit fingerprints are within a small Hamming distance.

Identical fingerprints are deduplicated first. The bits are then assigned round-robin to ``radius + key_bands`` bands.
Two fingerprints within the radius match in at least ``key_bands`` bands, so bucketing by every such band combination
finds all pairs (Manku et al., 2007). Within a bucket, distances are computed with bit slicing. Large buckets are split
into tiles, and each task emits only a spanning forest of the edges it finds.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
)

from dawncast.llm.batches import (
    expand_ranges,
    slice_batches,
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_offsets,
    to_numpy,
    align_batches_to_groups,
)
from dawncast.llm.bit_slices import find_pairs_within_radius
from dawncast.llm.components import (
    NO_ID,
    connected_components,
    union_sets,
    resolve_component_id,
)
from dawncast.llm.frames import (
    TILE_COLUMNS,
    document_key,
    in_tiles,
    select_kept_documents,
    skewed_join,
    select_id_and_text,
)
from dawncast.llm.words import split_on_whitespace
from dawncast.session import materialize

_SHINGLE_SEED = 42
_BUCKET_COLUMNS = ("mask", "masked")
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash: bit ``b`` is set if it is set in more than half of the XXH64 shingle hashes."""
    words = split_on_whitespace(split_on_whitespace(pc.ascii_lower(texts)).joined())
    n_words = words.counts()
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    first_words = expand_ranges(words.offsets[:-1], n_shingles)
    text_indices = offsets_to_segment_ids(lengths_to_offsets(n_shingles))
    last_words = (
        np.minimum(first_words + shingle_words, words.offsets[1:][text_indices]) - 1
    )
    content = words.content.tobytes()
    hash_fn = xxhash.xxh64_intdigest
    spans = zip(words.starts[first_words].data, words.ends[last_words].data)
    hashes = np.fromiter(
        (hash_fn(content[start:end], _SHINGLE_SEED) for start, end in spans),
        "<u8",
        len(first_words),
    )
    bit_counts = [
        np.bincount(
            256 * text_indices + byte_values, minlength=256 * len(texts)
        ).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte_values in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return np.packbits(
        2 * np.hstack(bit_counts) > n_shingles[:, None], bitorder="little"
    ).view("<u8")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    key_bands: int = 2,
    part_size: int = 8192,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint``, ``component_id``, ``kept`` flag and ``document`` key.

    Texts are split on ASCII whitespace and A-Z is lowercased. A shingle is ``shingle_words`` words joined by a space,
    and repeated shingles all count. Fingerprints are connected if their Hamming distance is at most ``radius``.
    ``component_id`` is the smallest id in the connected component, and the document with that id is kept.
    ``key_bands`` and ``part_size`` only affect performance: more bands give more but smaller buckets, and buckets
    larger than ``part_size`` are split.

    The output has one row per input row. A text shorter than a shingle is treated as a single shingle. Null or blank
    texts have fingerprint zero and are matched like any other, and long texts are not truncated. Null ids sort last,
    so ``component_id`` is null only if the component has no other id. Among different texts with the same id, at most
    one is kept per component, and duplicate rows get the same result. Other columns are ignored, and empty input
    produces empty output.
    """
    if (
        min(shingle_words, key_bands, part_size) < 1
        or not 0 <= radius <= 64 - key_bands
    ):
        raise ValueError(
            "Sizes must be positive, and the radius must lie between 0 and 64 - key_bands."
        )

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            fingerprints = compute_fingerprints(batch["text"], shingle_words).view(
                "<i8"
            )
            yield pa.record_batch(
                {"document": batch["document"], "fingerprint": fingerprints}
            )

    texts = select_id_and_text(
        docs,
        id_col,
        text_col,
        document_key(col(id_col), col(text_col)).alias("document"),
    )
    schema = "document struct<doc_id: long, digest: binary>, fingerprint long"
    doc_fingerprints = materialize(
        texts.mapInArrow(fingerprint_batches, schema).withColumn(
            "row", monotonically_increasing_id()
        )
    )

    first_document = min_by("document", struct(isnull("document.doc_id"), "document"))
    node = struct(coalesce("first.doc_id", lit(NO_ID)).alias("id"), "fingerprint")
    distinct_fingerprints = doc_fingerprints.groupBy("fingerprint").agg(
        count("*").alias("count"), first_document.alias("first")
    )
    distinct_fingerprints = materialize(distinct_fingerprints.withColumn("node", node))
    roots = connected_components(
        materialize(_build_edges(distinct_fingerprints, radius, key_bands, part_size))
    )

    groups = distinct_fingerprints.join(roots, "node", "left").select(
        "fingerprint", "first", "root"
    )
    return skewed_join(
        doc_fingerprints, groups, ["fingerprint"], sizes=distinct_fingerprints
    ).select(
        "document.doc_id",
        "fingerprint",
        resolve_component_id(col("root.id"), col("first.doc_id")).alias("component_id"),
        (isnull("root") & (col("document") == col("first"))).alias("kept"),
        "document",
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options: int
) -> DataFrame:
    """Keep one full row of ``docs`` per component. ``options`` are passed to :func:`find_near_duplicate_groups`."""
    groups = find_near_duplicate_groups(
        docs, id_col=id_col, text_col=text_col, **options
    )
    return select_kept_documents(docs, groups, id_col, text_col)


def band_masks(radius: int, key_bands: int) -> list[int]:
    """Return signed 64-bit masks such that any two fingerprints within ``radius`` match under at least one mask."""
    n_bands = radius + key_bands
    bands = [
        sum(1 << bit for bit in range(band, 64, n_bands)) for band in range(n_bands)
    ]
    return (
        np.array([sum(subset) for subset in combinations(bands, key_bands)], np.uint64)
        .view(np.int64)
        .tolist()
    )


def _build_edges(
    distinct_fingerprints: DataFrame, radius: int, key_bands: int, part_size: int
) -> DataFrame:
    masks = array(*(lit(mask).cast("long") for mask in band_masks(radius, key_bands)))
    postings = distinct_fingerprints.select("node", explode(masks).alias("mask"))
    postings = postings.withColumn(
        "masked", col("node.fingerprint").bitwiseAND(col("mask"))
    )
    node_type = distinct_fingerprints.schema["node"].dataType.simpleString()
    tiles = in_tiles(postings, _BUCKET_COLUMNS, "node", part_size)
    return tiles.mapInArrow(
        partial(_find_tile_edges, radius=radius), f"node {node_type}, other {node_type}"
    )


def _find_tile_edges(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch, tile_offsets in align_batches_to_groups(
        batches, [*_BUCKET_COLUMNS, *TILE_COLUMNS]
    ):
        nodes = batch["node"]
        row_indices = np.arange(len(batch))
        tile_ids = offsets_to_segment_ids(tile_offsets)
        part_offsets = run_offsets(tile_ids, to_numpy(batch["part"]))
        # In a single-part tile, compare each row with the rows after it; otherwise, with all rows of the later part.
        is_single_part = to_numpy(batch["low_part"]) == to_numpy(batch["high_part"])
        candidate_starts = np.where(
            is_single_part,
            row_indices + 1,
            part_offsets[1:][offsets_to_segment_ids(part_offsets)],
        )
        fingerprints = to_numpy(nodes.field("fingerprint")).view("<u8")
        roots = row_indices
        for left, right in find_pairs_within_radius(
            fingerprints, candidate_starts, tile_offsets[1:][tile_ids], radius
        ):
            roots = union_sets(roots, left, right)
        non_root_indices = np.flatnonzero(roots != row_indices)
        yield pa.record_batch(
            {
                "node": nodes.take(non_root_indices),
                "other": nodes.take(roots[non_root_indices]),
            }
        )
