"""Small test corpora. All personal data, credentials and text are synthetic."""

import hashlib
import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tests.rows import frame, write

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"
EMBEDDINGS_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT"

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = "doc row text_hash words size spans blob origin copy epoch taken verdict fingerprint new_text".split()
WIDE_DOCUMENTS_SCHEMA = f"{DOCUMENTS_SCHEMA}, {', '.join(f'{name} STRING' for name in CONFLICTING_COLUMNS)}, `odd.name` MAP<STRING, INT>"

SYLLABLES = {
    "en": "th er in the and ing ly wh ou ed".split(),
    "de": "sch ung ein ver keit ü ach pf ge tz".split(),
    "es": "ción ño lla que rr os ado ja í ez".split(),
    "fi": "kää yy ssa lli vuo öi kko hä uu mi".split(),
}


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def generate_fuzz_texts(
    seed: int, fragments: Sequence[str], count: int, max_fragments: int = 30
) -> list[str]:
    """Generate texts by randomly concatenating ``fragments`` to exercise the boundaries between them."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(fragments, k=rng.randint(1, max_fragments)))
        for _ in range(count)
    ]


def make_edge_case_rows(texts: Iterable[str | None]) -> list[tuple]:
    """Return document rows for ``texts`` with ids from 100, plus a duplicate of the first row and edge-case rows."""
    rows = [
        (100 + i, text, "en", f"s{i % 3}", len(text or ""))
        for i, text in enumerate(texts)
    ]
    return rows + [
        rows[0],
        (1, None, None, None, None),
        (2, "", "en", "s0", 0),
        (3, " \t\n\x0b\x0c\r ", "de", "", 7),
        (4, "😀 İ ẞ K Σ\u00a0x\u2028y \x00", None, "é", None),
        (5, generate_text(5, 60_000), "en", "s1", None),
        (6, "x" * 200_000, None, "s2", None),
        (7, generate_text(71, 50), "en", "s0", None),
        (7, generate_text(72, 50), "en", "s0", None),
        (None, generate_text(8, 50), "en", None, None),
        (-(1 << 63), generate_text(9, 50), "en", "s1", None),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return frame(spark, WIDE_DOCUMENTS_SCHEMA, map(_widen_row, rows))


def write_corpus(
    data_dir: Path,
    rows: Iterable[tuple] = (),
    benchmark: Iterable[tuple] = (),
    vectors=(),
) -> str:
    write(data_dir / "documents.parquet", WIDE_DOCUMENTS_SCHEMA, map(_widen_row, rows))
    write(data_dir / "benchmark.parquet", BENCHMARK_SCHEMA, benchmark)
    write(
        data_dir / "embeddings.parquet",
        f"{EMBEDDINGS_SCHEMA}, point STRING, cells STRING, kept STRING",
        vectors,
    )
    return str(data_dir)


def _widen_row(row: tuple) -> tuple:
    return (*row, *[None] * (5 - len(row)), *CONFLICTING_COLUMNS, {"k": 1})


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_normalized_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in the same order as ``collect_sorted``, with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def reference_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """For each node in ``0 .. num_nodes - 1``, return the smallest node in its connected component."""
    parents = list(range(num_nodes))

    def find_root(node: int) -> int:
        while parents[node] != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parents[high] = low
    return [int(find_root(node)) for node in range(num_nodes)]
