import json
from datetime import UTC, date, datetime, timedelta, timezone

from hypothesis import given, settings
from hypothesis import strategies as st

from bestiary.functions.json_text import is_json_object, parse_object
from bestiary.functions.times import instant, utc_day, utc_hour
from bestiary.functions.trees import flatten
from bestiary.functions.urls import chain_url, id_from_url, species_url
from tests.helpers import make_df, march_utc, collect_tuples

OBJECTS = {
    "{}": (None, None),
    ' {"id": 1}\r\n': (1, None),
    '{"other": [{"id": 5}], "tags": ["a"], "id": 2}': (2, ["a"]),
    '{"id": 1, "id": 3}': (3, None),
    '{"id": "seven", "tags": ["kept"]}': (None, ["kept"]),
    '{"id": 99999999999999999999, "tags": []}': (None, []),
    '{"tags": {"a": 1}, "id": 4}': (4, None),
    '{"flawed": "x", "id": 5}': (5, None),
    '{"id": 7, "_end_of_framed_text": false}': (7, None),
    '{"id": 6, "deep": ' + "[" * 3000 + "]" * 3000 + "}": (6, None),
}
# Synthetic test inputs that are deliberately not valid JSON objects.
NOT_OBJECTS = [
    None,
    "",
    "  ",
    "null",
    "12",
    '"text"',
    "[]",
    '[{"id": 1}]',
    "<html></html>",
    '{"id": 1',
    '{"id": 1, "tags": ["a"',
    '{"id": 1,}',
    '{"id": 01}',
    '{"id": NaN}',
    '{"id": 1 "tags": []}',
    '{"tags": [oops], "id": 1}',
    "{'id': 1}",
    '{"tags": ["a\tb"]}',
    '{"tags": ["\\x"]}',
    '{"id": 1} trailing',
    '{"id": 1}{"id": 2}',
    '{"id": 1},{"id": 2}',
    '{"id": 1}]',
    '{"id": 1}]}',
    '{"id": 1}}',
    '{"id": 1},{"_end_of_framed_text": true}] junk',
    '{"id": 1}], "_framed_text": [{"id": 2}',
]


def test_accepts_only_well_formed_json_objects(spark):
    texts_df = make_df(
        spark, "text string", [(text,) for text in [*OBJECTS, *NOT_OBJECTS]]
    )
    rows = collect_tuples(
        texts_df.select(
            "text",
            is_json_object("text"),
            parse_object("text", "id bigint, tags array<string>"),
        )
    )
    expected = {
        text: (True, {"id": object_id, "tags": tags})
        for text, (object_id, tags) in OBJECTS.items()
    }
    expected |= dict.fromkeys(NOT_OBJECTS, (False, None))
    assert {text: (is_valid, parsed) for text, is_valid, parsed in rows} == expected


def test_id_from_url_parses_second_to_last_segment_if_digits_only(spark):
    expected = {
        "/creature/7/": 7,
        "/creature/007/": 7,
        "/creature/7/x": 7,
        f"/creature/{2**63 - 1}/": 2**63 - 1,
        f"/creature/{2**63}/": None,
        "/creature/7": None,
        "/creature/-7/": None,
        "/creature/ 7/": None,
        "/creature/7\n/": None,
        "/creature/٧/": None,
        "7": None,
        None: None,
    }
    urls_df = make_df(spark, "url string", [(url,) for url in expected])
    assert dict(collect_tuples(urls_df.select("url", id_from_url("url")))) == expected


def test_builds_urls_from_given_base_url(spark):
    urls_df = make_df(spark, "id bigint", [(5,)]).select(
        species_url("id", "http://a"), chain_url("id", "http://a")
    )
    assert collect_tuples(urls_df) == [
        ("http://a/species/5", "http://a/evolution-chain/5/")
    ]


def test_truncates_to_utc_day_and_hour_including_before_epoch(spark):
    pre_epoch = datetime(1969, 12, 31, 23, 59, tzinfo=UTC)
    timestamps_df = make_df(
        spark,
        "at timestamp",
        [(march_utc(2, microseconds=-1),), (march_utc(2),), (pre_epoch,)],
    )
    assert collect_tuples(timestamps_df.select(utc_day("at"), utc_hour("at"))) == [
        (date(2025, 3, 1), march_utc(1, 23)),
        (date(2025, 3, 2), march_utc(2)),
        (date(1969, 12, 31), pre_epoch.replace(minute=0)),
    ]


def test_timestamp_literals_respect_timezone_and_default_to_utc(spark):
    naive = datetime(2025, 3, 1, 2, 0, 0, 1)
    aware = naive.replace(tzinfo=timezone(timedelta(hours=2)))
    assert collect_tuples(spark.range(1).select(instant(naive), instant(aware))) == [
        (march_utc(1, 2, microseconds=1), march_utc(1, microseconds=1))
    ]


JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.text('a"\\[]{},: \u00e9'),
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(st.sampled_from(["kids", "name", "other"]), inner),
)


@settings(max_examples=500)
@given(JSON_VALUES, st.sampled_from([None, 2]))
def test_flatten_matches_recursive_preorder_traversal(root, indent):
    def traverse(value, depth):
        fields = value if isinstance(value, dict) else {}
        children = fields["kids"] if isinstance(fields.get("kids"), list) else []
        yield depth, len(children), fields.get("name")
        for child in children:
            yield from traverse(child, depth + 1)

    nodes = flatten(
        json.dumps({"other": root, "top": root}, indent=indent), "top", "kids", ["name"]
    )
    actual = [(node.depth, node.child_count, node.fields.get("name")) for node in nodes]
    assert actual == ([] if root is None else list(traverse(root, 0)))
    assert all(nodes[node.parent].depth == node.depth - 1 for node in nodes[1:])


def test_flatten_uses_last_duplicate_key_and_handles_deeply_nested_fields():
    nested_arrays = "[" * 100_000 + "]" * 100_000
    text = f'{{"top": {{"kids": [{{}}, {{}}], "name": {{"junk": {nested_arrays}, "text": "a"}}, "kids": [{{"name": 1}}]}}}}'
    root, child = flatten(text, "top", "kids", ["name"])
    assert (root.child_count, root.fields["name"]["text"], child.fields) == (
        1,
        "a",
        {"name": 1},
    )
