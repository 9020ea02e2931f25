import random

from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import reference_connected_components
from tests.rows import collect_sorted, frame
from tickloom.llm.documents import iter_word_chunks
from tickloom.llm.frequencies import frequency_cutoff
from tickloom.operators.components import connected_components


@given(st.text("ab \n\x0b\x1cé", max_size=60), st.integers(1, 5), st.integers(1, 12))
def test_word_chunks_contain_each_ngram_exactly_once(text, ngram_size, chunk_bytes):
    words = text.encode().split()

    def extract_ngrams(tokens: list[bytes], offset: int) -> list[tuple]:
        return [
            (offset + i, tokens[i : i + ngram_size])
            for i in range(max(len(tokens) - ngram_size + 1, 1 if tokens else 0))
        ]

    chunks = iter_word_chunks(text.encode(), ngram_size, chunk_bytes)
    assert [
        ngram for offset, tokens in chunks for ngram in extract_ngrams(tokens, offset)
    ] == extract_ngrams(words, 0)


def test_connected_components_handles_chains_stars_and_self_loops(spark):
    nodes = random.Random(1).sample(range(300), 300)
    edges = [
        *zip(nodes[:60], nodes[1:61]),
        *((nodes[100], node) for node in nodes[100:200]),
        (nodes[250],) * 2,
    ]
    components = connected_components(
        frame(spark, "a BIGINT, b BIGINT", edges + edges[:9])
    )
    assert collect_sorted(components) == [
        (node, root)
        for node, root in enumerate(reference_connected_components(300, edges))
        if node != root
    ]


def test_frequency_cutoff_respects_row_limit(spark):
    counts = frame(spark, "n BIGINT", zip([1] * 50 + [2] * 10 + [900, 901, 10**15]))
    assert [
        frequency_cutoff(counts, "n", max_rows) for max_rows in (0, 2, 12, 13, 63)
    ] == [10**15, 901, 2, 1, 0]
