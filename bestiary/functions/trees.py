"""Flatten recursive JSON trees, which a Spark schema cannot fully describe.

Spark's JSON and variant readers recurse or copy every subtree, so this parser makes a single pass with an
explicit stack. It runs in linear time, has no depth limit and imports nothing else from this package.
"""

import json
import re
from collections.abc import Collection
from dataclasses import dataclass, field

_SEPARATORS = re.compile(r"[\s,]*")
_KEY = re.compile(r'("(?:[^"\\]++|\\.)*+")\s*:\s*')
_TOKEN = re.compile(r'"(?:[^"\\]++|\\.)*+"|[\[\]{}]|[^\s,:\[\]{}"]+')
_NESTING = {"[": 1, "{": 1, "]": -1, "}": -1}


@dataclass(eq=False)
class Node:
    """A tree node with its extracted `fields`. `parent` is an index into the list of nodes."""

    parent: int | None
    depth: int
    child_count: int = 0
    fields: dict = field(default_factory=dict)


def flatten(
    text: str, root: str, children_key: str, field_names: Collection[str]
) -> list[Node]:
    """Return the tree nodes under key `root` of the well-formed JSON object `text`, in pre-order.

    Every element of a node's `children_key` array becomes a node; non-object elements have no fields.
    For duplicate keys, the last value is used. A missing or null root returns an empty list.
    """
    decoder, nodes = json.JSONDecoder(), []
    # One stack entry per open container: (node index or None for the document, whether it is a children array).
    stack, pos = [(None, False)], text.index("{") + 1

    def add_node(parent: int | None, start: int) -> int:
        nodes.append(Node(parent, 0 if parent is None else nodes[parent].depth + 1))
        if text[start] != "{":
            return _find_value_end(text, start)
        stack.append((len(nodes) - 1, False))
        return start + 1

    while stack:
        node_index, in_children_array = stack[-1]
        pos = _SEPARATORS.match(text, pos).end()
        if text[pos] in "]}":
            stack.pop()
            pos += 1
        elif in_children_array:
            nodes[node_index].child_count += 1
            pos = add_node(node_index, pos)
        else:
            key = decoder.raw_decode(text, pos)[0]
            pos = _KEY.match(text, pos).end()
            if node_index is None and key == root:
                nodes.clear()
                pos = (
                    _find_value_end(text, pos)
                    if text.startswith("null", pos)
                    else add_node(None, pos)
                )
            elif node_index is not None and key == children_key:
                del nodes[node_index + 1 :]
                nodes[node_index].child_count = 0
                if text[pos] == "[":
                    stack.append((node_index, True))
                pos = pos + 1 if text[pos] == "[" else _find_value_end(text, pos)
            elif node_index is not None and key in field_names:
                nodes[node_index].fields[key], pos = _read_value(decoder, text, pos)
            else:
                pos = _find_value_end(text, pos)
    return nodes


def _read_value(
    decoder: json.JSONDecoder, text: str, start: int, max_depth: int = 4
) -> tuple[object, int]:
    """Decode the JSON value at `start` and return (value, end offset).

    If the standard decoder fails, decode element by element, up to `max_depth` levels deep.
    Values that still cannot be decoded become None.
    """
    try:
        return decoder.raw_decode(text, start)
    except (RecursionError, ValueError):
        if not max_depth or text[start] not in "[{":
            return None, _find_value_end(text, start)
    items, pos = {}, start + 1
    while text[pos := _SEPARATORS.match(text, pos).end()] not in "]}":
        key = len(items)
        if text[start] == "{":
            key = decoder.raw_decode(text, pos)[0]
            pos = _KEY.match(text, pos).end()
        items[key], pos = _read_value(decoder, text, pos, max_depth - 1)
    return items if text[start] == "{" else list(items.values()), pos + 1


def _find_value_end(text: str, start: int) -> int:
    depth = 0
    for token in _TOKEN.finditer(text, start):
        depth += _NESTING.get(token[0], 0)
        if depth == 0:
            return token.end()
    raise ValueError("The JSON text ends within a value.")
