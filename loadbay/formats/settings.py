"""Merge a workflow's settings documents and flatten the result."""

import json
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import Any

DEFAULT_SECTION = "DEFAULT"


class _RawNumber(str):
    """A JSON number that preserves its original text."""


_TYPE_NAMES = {
    str: "string",
    _RawNumber: "number",
    bool: "boolean",
    list: "list",
    dict: "map",
}


def effective_settings(
    documents: Sequence[str | None], environment: str
) -> dict[str, Any]:
    """Apply each document's environment overrides to its defaults, then merge documents in order.

    Raises:
        ValueError: A document is missing or is not a JSON object.
    """
    resolved = []
    for document in map(_parse, documents):
        sections = (document.get(name) for name in (DEFAULT_SECTION, environment))
        resolved.append(
            reduce(overlay, (s for s in sections if isinstance(s, dict)), {})
        )
    return reduce(overlay, resolved, {})


def without_repeated_keys(document: str | None) -> str | None:
    """Deduplicate a JSON object's keys, keeping the last value. Return None if parsing fails."""
    try:
        return document and _replace_lone_surrogates(_to_compact_json(_parse(document)))
    except (ValueError, RecursionError):
        return None


def yaml_as_json(document: str | None) -> str | None:
    """Convert a YAML document to JSON, or return None on failure. Requires PyYAML."""
    import yaml

    try:
        return json.dumps(yaml.safe_load(document or ""), default=str)
    except (yaml.YAMLError, TypeError, ValueError):
        return None


def overlay(lower: Any, upper: Any) -> Any:
    """Deep-merge two dicts. If either value is not a dict, return ``upper``, even if it is None."""
    if isinstance(lower, dict) and isinstance(upper, dict):
        return lower | {
            key: overlay(lower.get(key), value) for key, value in upper.items()
        }
    return upper


def flatten_settings(
    settings: dict[str, Any], prefix: tuple[str, ...] = ()
) -> Iterator[tuple]:
    """Yield ``(key path, type name, text)`` for each leaf, including lists and empty dicts."""
    for key, value in settings.items():
        key_path = (*prefix, _replace_lone_surrogates(key))
        if isinstance(value, dict) and value:
            yield from flatten_settings(value, key_path)
        elif value is None:
            yield key_path, "null", None
        else:
            text = value if isinstance(value, str) else _to_compact_json(value)
            yield key_path, _TYPE_NAMES[type(value)], _replace_lone_surrogates(text)


def _parse(document: str | None) -> dict[str, Any]:
    def reject(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    parsed = json.loads(
        document or "null",
        parse_int=_RawNumber,
        parse_float=_RawNumber,
        parse_constant=reject,
    )
    if not isinstance(parsed, dict):
        raise ValueError("a document is missing or is no object")
    return parsed


def _to_compact_json(value: Any) -> str:
    if isinstance(value, list):
        return f"[{','.join(map(_to_compact_json, value))}]"
    if isinstance(value, dict):
        entries = (
            f"{_to_compact_json(key)}:{_to_compact_json(item)}"
            for key, item in value.items()
        )
        return f"{{{','.join(entries)}}}"
    return (
        value
        if isinstance(value, _RawNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def _replace_lone_surrogates(text: str) -> str:
    """Replace unpaired surrogates with U+FFFD. JSON allows them, but UTF-8 cannot encode them."""
    return text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
