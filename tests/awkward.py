"""A small synthetic catalogue covering edge cases: nulls, duplicates, ties and malformed records."""

import json
import random

from bestiary.functions.urls import API_ROOT
from bestiary.plans.marts import MAIN_STATS
from bestiary.tables import (
    ABILITIES,
    CHAINS,
    DETAILS,
    DOCUMENT_RESPONSES,
    INDEX,
    INDEX_RESPONSES,
    MOVES,
    RELATIONS,
    SPECIES,
    STATS,
    TYPE_RESPONSES,
    TYPES,
)
from tests.helpers import creature, march_utc, node, response

IDS = [-(2**63), -5, 0, *range(1, 25), 2**53 + 1, 2**63 - 1]
# The last two sort in opposite order by code point and by UTF-16 code unit.
NAMES = [
    "ash",
    "Ash",
    " ash",
    "",
    'o\'ak "x"',
    "café",
    "café",
    "a -> b",
    "fir",
    "Ａ",
    "\U0001f332",
]
TYPE_NAMES = ["leaf", "Leaf", "fire", "wave", "rock ", "none", "it's", "\U0001f525"]
STAT_NAMES = [*MAIN_STATS.values(), "luck", "HP"]
# Several timestamps fall on or next to a day, hour or query window boundary.
TIMES = [
    march_utc(1, 2),
    march_utc(8),
    march_utc(8, microseconds=1),
    march_utc(8, minutes=20),
    march_utc(8, minutes=40),
    march_utc(15, microseconds=-1),
    march_utc(15),
    march_utc(22),
    march_utc(25, 23),
]
# Deliberately corrupted bodies.
BROKEN_BODIES = [
    None,
    "",
    " \t\r\n",
    "null",
    "[]",
    '[{"id":1}]',
    "<html>",
    '{"id":1',
    '{"id":1} x',
    "{'id':1}",
    "7",
]


def awkward_catalogue(seed=0):
    """Generate edge-case rows for every input table."""
    generator = _EdgeCaseGenerator(random.Random(seed))
    tables = {**generator.history(), **generator.responses()}
    # Guarantee one repairable broken chain regardless of the seed.
    tables[CHAINS].append((99, 203, None, None, None, TIMES[0]))
    valid_chain = {"id": 98, "chain": generator.tree(3)}
    tables[DOCUMENT_RESPONSES].append(
        response(-1, "evolution-chain", "/evolution-chain/99/", valid_chain)
    )
    return tables


class _EdgeCaseGenerator:
    def __init__(self, rng):
        self.rng = rng

    def maybe(self, values):
        return None if self.rng.random() < 0.12 else self.rng.choice(values)

    def rows(self, count, *column_choices, null_ids=True):
        """Generate history rows for most ids, including some duplicates and a few recent rows."""
        ids = self.rng.sample(IDS, 22)
        timestamps = [*TIMES * 6, march_utc(26)]
        pick_id = self.maybe if null_ids else self.rng.choice
        rows = [
            (
                pick_id(ids),
                *map(self.maybe, column_choices),
                self.rng.choice(timestamps),
            )
            for _ in range(count)
        ]
        return rows + self.rng.sample(rows, count // 5)

    def damaged(self, value):
        """Return a copy of a document with random fields dropped and random values set to null."""
        if isinstance(value, dict):
            return {
                key: self.maybe([self.damaged(item)])
                for key, item in value.items()
                if self.rng.random() > 0.05
            }
        return (
            [self.maybe([self.damaged(item)]) for item in value]
            if isinstance(value, list)
            else value
        )

    def creature(self, creature_id):
        stats = {
            name: self.rng.choice([10, 20]) for name in self.rng.sample(STAT_NAMES, 5)
        }
        return self.damaged(
            creature(
                creature_id, self.rng.sample(TYPE_NAMES, 2), stats, moves=NAMES[:3]
            )
        )

    def tree(self, depth):
        """Generate an evolution tree. Inner nodes use a dedicated species per depth to avoid cycles."""
        names = [f"form-{depth}"] * 3 if depth else NAMES
        children = [
            self.tree(depth - 1) for _ in range(self.rng.choice([1, 2]) if depth else 0)
        ]
        return node(
            self.rng.choice([*names, "ASH"]), *children, level=self.maybe([5, 9])
        )

    def history(self):
        rng, small_ints = self.rng, [0, 1, 2]
        chain_urls = [
            f"{API_ROOT}/evolution-chain/{chain_id}{suffix}"
            for chain_id in range(30)
            for suffix in ("/", "/", "")
        ]
        index = [
            (
                key,
                name,
                f"{API_ROOT}/creature/{rng.choice([key, key, key, 3])}/",
                fetched_at,
            )
            for key, name, fetched_at in self.rows(90, NAMES)
        ]
        details = [
            (
                key,
                *values,
                rng.choice([json.dumps(self.creature(key))] * 4 + ["{", "[]"]),
                fetched_at,
            )
            for key, *values, fetched_at in self.rows(
                70, small_ints, small_ints, [50, 60, 90]
            )
        ]
        # Edges point from lower to higher ids, so the only cycles are the unreachable ones added below.
        id_pairs = [sorted(rng.sample(IDS, 2)) for _ in range(26)]
        edges = [(self.maybe([src]), self.maybe([dst])) for src, dst in id_pairs]
        edges += [
            (101, 102),
            (102, 101),
            (102, 103),
            (103, 104),
            (104, 104),
            (103, 24),
            (None, 105),
            (105, 106),
        ]
        chains = [
            (
                rng.randrange(6),
                *edge,
                self.maybe(small_ints),
                self.maybe(NAMES),
                rng.choice(TIMES),
            )
            for edge in edges * 2
        ]
        relations = [
            (
                rng.choice(TYPE_NAMES[:5]),
                rng.choice(TYPE_NAMES),
                rng.choice([0.0, 0.5, 0.5, 2.0, 2.0, 2.0]),
                fetched_at,
            )
            for fetched_at in TIMES[:2] * 20
        ]
        species = self.rows(
            40,
            NAMES,
            chain_urls,
            NAMES,
            NAMES,
            NAMES,
            ["era-1", "era-2"],
            null_ids=False,
        )
        return {
            INDEX: index,
            DETAILS: details,
            TYPES: self.rows(70, TYPE_NAMES, [1, 1, 2, 3]),
            STATS: self.rows(700, STAT_NAMES, [10, 20], small_ints),
            ABILITIES: self.rows(80, NAMES[:4], [True, False], small_ints),
            MOVES: self.rows(200, NAMES[:2], ["growth"], [0]),
            SPECIES: species
            + [
                (200 + depth, f"form-{depth}", *[None] * 5, TIMES[0])
                for depth in (1, 2, 3)
            ],
            CHAINS: chains,
            RELATIONS: [*relations, ("void", "none", 1.0, TIMES[0])],
        }

    def answers(self, requests):
        """Generate 0-3 valid or invalid responses per (kind, path, body factory), then duplicate some of them."""
        rng, rows = self.rng, []
        for kind, path, make_body in requests:
            for _ in range(rng.choice([0, 2, 2, 3, 3])):
                valid_body = json.dumps(
                    make_body(),
                    indent=rng.choice([None, 1]),
                    ensure_ascii=rng.random() < 0.5,
                )
                body = valid_body if rng.random() < 0.75 else rng.choice(BROKEN_BODIES)
                status = self.maybe([200] * 10 + [203, 404])
                received_at = march_utc(
                    30, rng.choice([0, 5, 24]), microseconds=rng.choice([0, -1])
                )
                rows.append(response(len(rows), kind, path, body, status, received_at))
        rows += rng.sample(rows, len(rows) // 4)
        return rng.sample(rows, len(rows))

    def responses(self):
        rng = self.rng

        def make_named_fields(*keys):
            return {key: {"name": rng.choice(NAMES)} for key in keys}

        def make_creature_list():
            suffixes = [f"{key}/" for key in rng.sample(IDS, 9)] + [
                "7",
                "abc/",
                f"{2**63}/",
                "٧/",
                "007/",
                "1\n/",
            ]
            return {
                "results": self.damaged(
                    [
                        {"name": "ash", "url": f"{API_ROOT}/creature/{suffix}"}
                        for suffix in suffixes
                    ]
                )
            }

        def make_species():
            chain = {"url": f"{API_ROOT}/evolution-chain/{rng.randrange(30)}/"}
            attributes = make_named_fields("color", "shape", "habitat", "generation")
            return self.damaged(
                {
                    "id": 1,
                    "name": f"new-{rng.randrange(99)}",
                    "evolution_chain": chain,
                    **attributes,
                }
            )

        def make_type_list():
            names = ["leaf", "it's", "it's", "mist", "dust", "Fire"]
            items = [
                {"name": name, "url": f"{API_ROOT}/type/{rng.randrange(4)}/"}
                for name in names
            ]
            return {"results": self.damaged(items)}

        def make_damage_relations():
            labels = [
                "double_damage_to",
                "half_damage_to",
                "no_damage_to",
                "half_damage_from",
            ]
            targets = {
                label: rng.sample(TYPE_NAMES, rng.choice([0, 0, 2])) for label in labels
            }
            return {
                "damage_relations": {
                    label: [{"name": name} for name in targets[label]]
                    for label in labels
                }
            }

        def make_chain(key):
            return {"id": key, "chain": self.maybe([self.damaged(self.tree(key % 4))])}

        return {
            INDEX_RESPONSES: self.answers(
                [
                    ("creature-list", f"/creature/?offset={n}", make_creature_list)
                    for n in range(5)
                ]
            ),
            DOCUMENT_RESPONSES: self.answers(
                [
                    (
                        "creature",
                        f"/creature/{key}/",
                        lambda key=key: self.creature(key),
                    )
                    for key in IDS
                ]
                + [("species", f"/species/{key}", make_species) for key in IDS]
                + [
                    (
                        "evolution-chain",
                        f"/evolution-chain/{key}/",
                        lambda key=key: make_chain(key),
                    )
                    for key in range(30)
                ]
            ),
            TYPE_RESPONSES: self.answers(
                [
                    ("type-list", f"/type?offset={page}", make_type_list)
                    for page in range(3)
                ]
                + [("type", f"/type/{key}/", make_damage_relations) for key in range(4)]
            ),
        }
