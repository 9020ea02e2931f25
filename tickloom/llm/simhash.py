"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get fingerprints that differ in few bits."""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, isnull, struct
from xxhash import xxh64_intdigest

from tickloom.llm.documents import (
    document_key,
    deduplicate_packed_rows,
    pack_rows,
    result_key,
    text_or_empty,
    iter_word_chunks,
)
from tickloom.llm.hamming_trie import BITS, link_fingerprints
from tickloom.operators.components import connected_components
from tickloom.session import checkpoint_and_release_shuffles

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return a signed fingerprint of the bits set in more than half of the text's XXH64 shingle hashes.

    ASCII letters are lowercased, and shingles are weighted by frequency. A text shorter than a shingle is treated
    as one shingle, and a text with no words has fingerprint 0.
    """
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    for _, words in iter_word_chunks(text.lower(), shingle_words):
        shingles = map(
            b" ".join,
            zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), ">u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` and ``kept`` for every row.

    Documents are linked when their fingerprints are within Hamming distance ``max_distance``. ``component_id`` is
    the smallest id in the connected component, and that document is marked ``kept``. Null ids sort last, and
    ``text_hash`` breaks ties. Texts with no words, including nulls, form one group. Fingerprints are deduplicated
    before the search, so exact duplicates add no search cost.
    """

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    fingerprints = checkpoint_and_release_shuffles(
        docs.select(
            document_key(),
            compute_fingerprints(text_or_empty().cast("binary")).alias("fingerprint"),
        )
    )
    edges = link_fingerprints(
        checkpoint_and_release_shuffles(fingerprints.select("fingerprint").distinct()),
        max_distance,
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    doc_components = checkpoint_and_release_shuffles(
        fingerprints.join(components, "fingerprint", "left").withColumn(
            "root", coalesce("root", "fingerprint")
        )
    )
    canonical_docs = doc_components.groupBy("root").agg(
        F.min(struct(isnull("doc.doc_id"), "doc")).doc.alias("leader")
    )
    return doc_components.join(
        checkpoint_and_release_shuffles(canonical_docs), "root"
    ).selectExpr(
        "doc.*", "fingerprint", "leader.doc_id AS component_id", "doc = leader AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return exactly one row of ``docs`` per near-duplicate group, even if that row has exact duplicates."""
    canonical_keys = (
        find_near_duplicates(docs, shingle_words, max_distance)
        .filter("kept")
        .select(result_key())
    )
    return (
        deduplicate_packed_rows(pack_rows(docs), "doc")
        .join(canonical_keys.distinct(), "doc", "left_semi")
        .select("row.*")
    )
