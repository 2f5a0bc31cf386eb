"""Tests for personal data detection. All addresses, numbers and handles are synthetic."""

import re
from hashlib import sha256

from hypothesis import given, settings
from hypothesis import strategies as st

from bestiary.llm import queries
from bestiary.llm.mentions import DISCOVERED, find_mentions
from bestiary.llm.personal_data import (
    BootstrapConfig,
    find_personal_data,
    learn_patterns,
)
from tests.helpers import row_multiset, collect_tuples
from tests.llm.corpus import documents, generate_text

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a@.-+ (é_0",
    "b.c",
    "@d.e",
    "1.2",
    "255",
    "256",
    "0007",
    "4111 1111 1111 1111",
    "+1 (555) 555-01",
]


def find_reference_matches(text):
    def is_valid(kind, candidate):
        digits = re.findall("[0-9]", candidate)
        luhn_digits = "".join(
            str(int(digit) * (1 + i % 2)) for i, digit in enumerate(reversed(digits))
        )
        if kind == "ip":
            return max(map(int, candidate.split("."))) <= 255
        if kind == "card":
            return 13 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


@settings(max_examples=2_000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_seed_mentions_match_reference_patterns(text):
    assert [
        mention for mention in find_mentions(text) if mention.kind != DISCOVERED
    ] == find_reference_matches(text)


def test_personal_data_query_finds_seeds_without_false_positives(spark, data_root):
    def build_expected_row(doc_id, text):
        seeds = find_reference_matches(text)
        serialized_spans = ",".join(":".join(map(str, seed)) for seed in seeds)
        counts = (sum(seed[0] == kind for seed in seeds) for kind in REFERENCE_PATTERNS)
        return (
            doc_id,
            *counts,
            sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    data_dir = str(data_root / "sf0.01")
    rows = collect_tuples(
        queries.read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    assert row_multiset(queries.personal_data_spans(spark, data_dir)) == row_multiset(
        [build_expected_row(*row) for row in rows]
    )


def test_bootstrapping_expands_seeds_only_through_specific_patterns(spark):
    emails = [f"user{i}@mail.test" for i in range(12)]
    handles = [f"@handle_{i}" for i in range(4)]
    phrases = [
        *(f"Reach me at: {mention}" for mention in emails + handles),
        *(f"ping {mention}" for mention in [*handles, "second_hand"]),
        *(f"of the {mention}" for mention in [*emails, "model-9000"]),
        *["of the river"] * 200,
        *["copied user0@mail.test"] * 50,
        "copied order-12345",
    ]
    texts = dict(
        enumerate(
            f"{generate_text(4, i)} {phrase} {generate_text(4, 1_000 + i)}"
            for i, phrase in enumerate(phrases)
        )
    )
    docs = documents(spark, texts.items())
    result = collect_tuples(find_personal_data(docs).select("doc_id", "discovered"))
    discovered = [
        texts[doc_id][span["start"] : span["end"]]
        for doc_id, spans in result
        for span in spans
    ]
    assert sorted(discovered) == sorted([*handles * 2, "second_hand"])
    first_round_patterns = {
        pattern
        for pattern, _ in collect_tuples(
            learn_patterns(docs, BootstrapConfig(rounds=1))
        )
    }
    assert first_round_patterns == {"at _", "me at _", "reach me at _"}


def test_finds_seeds_in_edge_case_rows(spark):
    padding = "a" * 500_000 + " " + "7" * 500_000 + " \U0001f600 "
    rows = [
        (1, None),
        (2, ""),
        (None, "a@b.c"),
        *[(3, "+1.2.3.4")] * 2,
        (4, f"{padding}a@b.c"),
    ]
    result = collect_tuples(
        find_personal_data(documents(spark, rows)).select("doc_id", "seeds")
    )
    trailing_email = ("email", len(padding), len(padding) + 5)
    assert row_multiset(
        [
            (doc_id, *(tuple(seed.values()) for seed in seeds))
            for doc_id, seeds in result
        ]
    ) == row_multiset(
        [
            (1,),
            (2,),
            (None, ("email", 0, 5)),
            *[(3, ("ip", 1, 8))] * 2,
            (4, trailing_email),
        ]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(documents(spark, [])).isEmpty()
