import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from custweave.llm.alignment import has_min_lcs_length, find_lcs_indices
from custweave.llm.near_dedup import (
    OrderMinHash,
    classify_near_duplicates,
    drop_near_duplicates,
    sketch,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    make_edge_case_documents,
    generate_words,
    get_shingles,
    text,
)


def lcs_length(left: list, right: list) -> int:
    row = [0] * (len(right) + 1)
    for left_item in left:
        prev_row, row = row, [0]
        for j, right_item in enumerate(right):
            row.append(
                prev_row[j] + 1
                if left_item == right_item
                else max(row[-1], prev_row[j + 1])
            )
    return row[-1]


def brute_force_clusters(texts: set[str]) -> dict[str, frozenset[str]]:
    shingles = {text: get_shingles(text) for text in texts}
    clusters = {text: frozenset([text]) for text in texts}
    shingle_counts = {text: Counter(shingles[text]) for text in texts}
    for left, right in combinations(sorted(texts, key=len), 2):
        min_overlap = 4 * (len(shingles[left]) + len(shingles[right])) / 9
        if (
            0 < min_overlap <= (shingle_counts[left] & shingle_counts[right]).total()
            and right not in clusters[left]
        ):
            if lcs_length(shingles[left], shingles[right]) >= min_overlap:
                clusters.update(
                    dict.fromkeys(
                        clusters[left] | clusters[right],
                        clusters[left] | clusters[right],
                    )
                )
    return clusters


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 3), max_size=25), st.lists(st.integers(0, 3), max_size=25)
)
def test_lcs_matches_full_dp_table(left, right):
    length = lcs_length(left, right)
    indices = find_lcs_indices(left, right)
    remaining = iter(right)
    assert has_min_lcs_length(left, right, length) and not has_min_lcs_length(
        left, right, length + 1
    )
    assert (
        len(indices) == length
        and indices == sorted(set(indices))
        and all(left[i] in remaining for i in indices)
    )


def test_banded_lcs_handles_long_shifted_sequences():
    rng = random.Random(6)
    left = [rng.randrange(50) for _ in range(1500)]
    for right in (
        left[200:] + left[:180],
        left[:700] + left[760:],
        left[-150:] + left[:900] + left[1000:],
    ):
        length = lcs_length(left, right)
        assert (
            has_min_lcs_length(left, right, length)
            and has_min_lcs_length(right, left, length)
            and not has_min_lcs_length(left, right, length + 1)
        )


def test_sketches_depend_on_order_and_repeats_but_not_punctuation():
    words = [f"w{i}" for i in range(60)]
    texts = [
        " ".join(words),
        ", ".join(words).upper(),
        " ".join(reversed(words)),
        "",
        "a " * 10,
        "a " * 200,
    ]
    row_indices, sketches = sketch(pa.array(texts), OrderMinHash(shingle_words=1))
    plain, punctuated, reversed_order, few_repeats, many_repeats = sketches.T
    assert row_indices.tolist() == [0, 1, 2, 4, 5]
    assert (
        (plain == punctuated).all()
        and not (plain == reversed_order).any()
        and not (few_repeats == many_repeats).any()
    )


def test_clusters_match_brute_force(spark, as_if_large):
    rng = random.Random(7)
    edge_cases = make_edge_case_documents()
    base_words = generate_words(rng, 150)
    chained_words = generate_words(rng, 120)
    common_prefix = text(rng, 80)
    texts = [apply_random_edits(rng, base_words, rng.randint(1, 6)) for _ in range(80)]
    for _ in range(40):
        chained_words = apply_random_edits(
            rng, chained_words, rng.choice([1, 2, 2, 3])
        ).split()
        texts.append(" ".join(chained_words))
    texts += [f"{common_prefix} {text(rng, rng.randint(5, 25))}" for _ in range(40)]
    texts += [
        " ".join(base_words[75:] + base_words[:75]),
        "Thanks a lot!",
        "thanks, a lot",
        "thanks a",
        "?!",
        *[texts[0]] * 70,
    ]
    rows = [*enumerate(texts), *edge_cases]

    clusters = brute_force_clusters({content or "" for _, content in rows})
    expected = []
    for doc_id, content in rows:
        member_ids = [
            other_id
            for other_id, other_content in rows
            if (other_content or "") in clusters[content or ""]
        ]
        min_id = min(
            (member_id for member_id in member_ids if member_id is not None),
            default=None,
        )
        expected.append((doc_id, min_id, len(member_ids), doc_id == min_id))
    assert_same_rows(classify_near_duplicates(documents(spark, rows)), expected)


def test_keeps_one_full_row_per_cluster(spark):
    rng = random.Random(8)
    long_doc_words = generate_words(rng, 30_000)
    unrelated_text = text(rng, 30_000)
    rows = [
        (5, " ".join(long_doc_words)),
        (2, apply_random_edits(rng, long_doc_words, 300)),
        (None, apply_random_edits(rng, long_doc_words, 3)),
    ]
    rows += [
        (3, f"{' '.join(long_doc_words)} {unrelated_text}"),
        (7, "twice"),
        (7, "twice"),
        (8, None),
        (9, ""),
        (None, "no id"),
    ]
    input_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"), [rows[i] for i in (1, 3, 4, 6, 8)]
    )


def test_empty_table(spark):
    assert classify_near_duplicates(documents(spark, [])).collect() == []
