import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from custweave.llm import repeated_passages
from custweave.llm.arrays import lengths_to_offsets
from custweave.llm.compact_windows import (
    PassageMatchConfig,
    build_compact_windows,
    find_first_matches,
    find_matched_tokens,
)
from custweave.llm.repeated_passages import remove_repeated_passages
from custweave.settings import session_settings
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    make_edge_case_documents,
    generate_words,
    get_shingles,
    text,
    tokenize_words,
)
from tests.odd_rows import LARGE_DATA_CONF

rng = random.Random(9)
PASSAGE = generate_words(rng, 60)
SHORT = generate_words(rng, 50)
FAMILY = generate_words(rng, 160)
MOSAIC = generate_words(rng, 50, "ru")
JOINED = generate_words(random.Random(3), 100)
REFRAIN = generate_words(random.Random(4), 60)


def embed_in_random_text(words: list[str]) -> str:
    return f"{text(rng, 20, 'de')}. {' '.join(words)}. {text(rng, 20, 'de')}"


ROWS = [
    (1, embed_in_random_text(PASSAGE)),
    *((doc_id, embed_in_random_text(PASSAGE)) for doc_id in range(100, 130)),
    (2, embed_in_random_text([*PASSAGE[:30], "inserted", *PASSAGE[30:]])),
    (3, embed_in_random_text(PASSAGE[:40])),
    (4, " ".join(SHORT)),
    (5, f"« {', '.join(SHORT).upper()}!"),
    (6, " ".join(generate_words(rng, 55) * 3)),
    (7, "la " * 300),
    (8, "la " * 80),
    # Every shingle of MOSAIC first occurs in a document that does not match the full passage.
    *(
        (doc_id, " ".join(MOSAIC[start : start + 12] * 9))
        for doc_id, start in enumerate(range(0, 41, 2), start=10)
    ),
    (40, " ".join(MOSAIC)),
    (41, " ".join(MOSAIC)),
    *(
        (doc_id, apply_random_edits(rng, FAMILY, rng.randint(2, 7)))
        for doc_id in range(200, 240)
    ),
    # A passage, a shorter line and the shingles spanning their boundary are each frequent before any document contains all of JOINED.
    *((doc_id, " ".join(JOINED[:60])) for doc_id in range(300, 325)),
    *(
        (doc_id, " ".join(JOINED[start : start + 12] * 5))
        for doc_id, start in enumerate(range(50, 89), start=330)
    ),
    *((doc_id, embed_in_random_text(JOINED[60:])) for doc_id in range(370, 395)),
    *((doc_id, " ".join(JOINED)) for doc_id in range(400, 403)),
    (
        500,
        f"{embed_in_random_text(REFRAIN)} {embed_in_random_text([*REFRAIN[:30], 'inserted', *REFRAIN[30:]])} {embed_in_random_text(REFRAIN)}",
    ),
    (501, "na " * 99),
    (502, "ta " * 100),
    (503, embed_in_random_text(generate_words(rng, 7) * 14)),
    (504, embed_in_random_text(generate_words(rng, 47) * 2)),
]


def get_passage_shingles(content: str | None) -> list[Counter]:
    shingles = get_shingles(content)
    return [
        Counter(shingles[start : start + 46]) for start in range(len(shingles) - 45)
    ]


def find_matching_passage_starts(
    content: str, earlier_docs: list[tuple[set, list[Counter]]]
) -> list[int]:
    """Return the start positions of passages with Jaccard similarity >= 0.8 (41 of 46 shingles) to an earlier passage."""
    doc_shingles = set(get_shingles(content))
    passages = get_passage_shingles(content)
    return [
        start
        for start, passage in enumerate(passages)
        if any(
            (passage & candidate).total() >= 41
            for shingles, candidates in [
                *earlier_docs,
                (doc_shingles, passages[: max(start - 49, 0)]),
            ]
            if sum(passage[shingle] for shingle in shingles.intersection(passage)) >= 41
            for candidate in candidates
        )
    ]


@pytest.fixture(scope="module")
def results(spark) -> list:
    with session_settings(spark, LARGE_DATA_CONF):
        edge_cases = make_edge_case_documents()
        return remove_repeated_passages(
            documents(
                spark,
                [*ROWS, *edge_cases, (8000, edge_cases[-1][1]), (-9, edge_cases[7][1])],
            )
        ).collect()


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 9), max_size=40), min_size=1, max_size=4),
    st.integers(1, 8),
)
def test_each_passage_maps_to_one_compact_window_with_its_min_hash(
    texts, passage_length
):
    hashes = np.array(sum(texts, []), np.uint64) << 40
    offsets = lengths_to_offsets(np.array(list(map(len, texts))))
    windows = zip(*build_compact_windows(hashes, offsets, passage_length))
    passages = sorted(
        (start, centre)
        for first, last, centre in windows
        for start in range(first, last + 1)
    )
    expected_starts = [
        start
        for low, high in zip(offsets, offsets[1:])
        for start in range(low, high - passage_length + 1)
    ]
    assert [start for start, _ in passages] == expected_starts
    for start, centre in passages:
        assert (
            start <= centre < start + passage_length
            and hashes[centre] == hashes[start : start + passage_length].min()
        )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(
            *[st.lists(st.integers(0, 3), min_size=1, max_size=25)] * 2,
            st.integers(-6, 6),
        ),
        min_size=1,
    )
)
def test_find_matched_tokens_agrees_with_multiset_comparison(pairs):
    expected = []
    for target, source, shift in pairs:
        starts = [
            start
            for start, source_start in product(
                range(len(target) - 4), range(len(source) - 4)
            )
            if abs(start + shift - source_start) < 5
            and (
                Counter(target[start : start + 5])
                & Counter(source[source_start : source_start + 5])
            ).total()
            >= 4
        ]
        expected += [
            any(start <= position < start + 5 for start in starts)
            for position in range(len(target))
        ]
    *sides, shifts = zip(*pairs)
    flat_sides = (
        (
            np.array(sum(side, []), np.uint64),
            lengths_to_offsets(np.array(list(map(len, side)))),
        )
        for side in sides
    )
    assert (
        find_matched_tokens(
            *flat_sides, np.array(shifts), PassageMatchConfig(5, 0.6, shingle_words=1)
        ).tolist()
        == expected
    )


def test_removed_words_match_brute_force(results):
    spans_by_id = {row.doc_id: row.spans for row in results}
    earlier_docs = []
    for doc_id, content in sorted(ROWS):
        removed_positions = set()
        for span in spans_by_id[doc_id]:
            data = content.encode()
            prefix_words = tokenize_words(data[: span.start].decode())
            span_words = tokenize_words(data[span.start : span.end].decode())
            assert span.n_words == len(span_words)
            assert span.source_id < doc_id or (
                span.source_id == doc_id and find_matching_passage_starts(content, [])
            )
            removed_positions.update(
                range(len(prefix_words), len(prefix_words) + len(span_words))
            )
        passages = [
            range(start, start + 50)
            for start in find_matching_passage_starts(content, earlier_docs)
        ]
        assert removed_positions == set().union(*passages), doc_id
        earlier_docs.append((set(get_shingles(content)), get_passage_shingles(content)))


def test_keeps_first_occurrence_and_removes_later_duplicates(results):
    output_texts = {row.doc_id: row.text for row in results}
    input_texts = dict(ROWS)
    assert all(output_texts[doc_id] == input_texts[doc_id] for doc_id in (1, 3, 4, 40))
    assert all(
        set(tokenize_words(output_texts[doc_id])).isdisjoint(PASSAGE)
        for doc_id in (2, *range(100, 130))
    )
    assert (output_texts[5], output_texts[8], output_texts[41]) == ("!", " ", "")


def test_removes_entire_duplicate_when_earliest_source_matches_partially(results):
    output_texts = {row.doc_id: row.text for row in results}
    assert tokenize_words(output_texts[400]) == JOINED[65:]
    assert (output_texts[401], output_texts[402]) == ("", "")


def test_removes_repeats_within_document_unless_they_overlap_their_source(results):
    output_words = {row.doc_id: tokenize_words(row.text) for row in results}
    assert output_words[6] == tokenize_words(dict(ROWS)[6])[:50]
    assert (output_words[7], output_words[501], output_words[502]) == (
        ["la"] * 50,
        ["na"] * 99,
        ["ta"] * 50,
    )
    assert output_words[500][20:80] == REFRAIN and set(
        output_words[500][80:]
    ).isdisjoint(REFRAIN)


def test_handles_edge_cases(results):
    *unchanged_rows, (last_id, long_text) = make_edge_case_documents()
    expected = Counter((doc_id, content or "") for doc_id, content in unchanged_rows)
    expected.update([(8000, long_text), (last_id, ""), (-9, "")])
    assert (
        Counter(
            (row.doc_id, row.text) for row in results if row.doc_id not in dict(ROWS)
        )
        == expected
    )


def test_empty_table(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(
            st.lists(st.integers(0, 6), min_size=5, max_size=5), st.integers(0, 60)
        ),
        max_size=6,
    ),
    st.lists(
        st.lists(st.integers(0, 6), min_size=1, max_size=9), min_size=60, max_size=60
    ),
    st.sampled_from([0, 40]),
)
def test_find_first_matches_agrees_with_multiset_comparison(
    queries, spans, unused_bits
):
    def has_match(passage: list[int], span: list[int]) -> bool:
        return any(
            (Counter(passage) & Counter(span[start : start + 5])).total() >= 4
            for start in range(len(span) - 4)
        )

    expected = [
        next((n for n in range(end) if has_match(passage, spans[n][:8])), -1)
        for passage, end in queries
    ]
    passages = (
        np.array([passage for passage, _ in queries], np.uint64).reshape(-1, 5)
        << unused_bits
    )
    flat_spans = np.array(sum(spans, []), np.uint64) << unused_bits, lengths_to_offsets(
        np.array(list(map(len, spans)))
    )
    ranges = np.array([[0] * len(queries), [end for _, end in queries]], np.int64)
    assert (
        find_first_matches(
            passages, flat_spans, ranges, lambda rows, _: np.full(len(rows), 8), 4
        ).tolist()
        == expected
    )


def test_near_misses_are_not_compared_with_every_occurrence_of_common_passage(
    spark, monkeypatch
):
    # Each near miss shares 41 shingles with the common passage, too far apart to match, and has 5 unique shingles.
    common_words = [f"word{i}" for i in range(51)]
    local_rng = random.Random(1)
    near_misses = [
        [*common_words[:gap], *common_words[gap + 2 :], f"end{gap}"]
        for gap in range(5, 45, 8)
    ]
    rows = [
        (doc_id, f"{text(local_rng, 9)} {' '.join(common_words)} {text(local_rng, 9)}")
        for doc_id in range(150)
    ]
    rows += [
        (doc_id, " ".join(words)) for doc_id, words in enumerate(near_misses, start=200)
    ]
    comparison_counts = []
    original_verify = repeated_passages._verify

    def verify_spy(steps, texts, comparisons, match_config):
        comparison_counts.append(comparisons.count())
        return original_verify(steps, texts, comparisons, match_config)

    monkeypatch.setattr(repeated_passages, "_verify", verify_spy)
    monkeypatch.setattr(repeated_passages, "_HOLDERS_PER_SLICE", 60, raising=False)
    changed_rows = (
        remove_repeated_passages(documents(spark, rows))
        .filter("size(spans) > 0")
        .collect()
    )
    assert {row.doc_id for row in changed_rows} == set(range(1, 150))
    assert sum(comparison_counts) < 2 * len(rows)


def test_deduplicates_source_excerpt_requests_for_common_passage(spark, monkeypatch):
    common_text = " ".join(f"word{i}" for i in range(60))
    rows = [
        (0, common_text),
        *((doc_id, f"{common_text} end{doc_id}") for doc_id in range(1, 150)),
    ]
    request_counts = []
    original_excerpts = repeated_passages._excerpts

    def excerpts_spy(steps, texts, spans):
        request_counts.append(spans.filter("doc = 0").count())
        return original_excerpts(steps, texts, spans)

    monkeypatch.setattr(repeated_passages, "_excerpts", excerpts_spy)
    changed_rows = (
        remove_repeated_passages(documents(spark, rows))
        .filter("size(spans) > 0")
        .collect()
    )
    assert {row.doc_id for row in changed_rows} == set(range(1, 150))
    assert request_counts[0] == 1
