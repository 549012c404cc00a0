"""Turn chat records of many layouts into one training format.

A record's layout is recognised by a hash over its nested field paths, which
selects a declarative mapping to canonical (role, text) turns.  The template
marks every turn; strings that it uses as marks are escaped inside texts, so the
turns can be read back exactly.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame

from callwise.llm.texts import map_texts

#: Where each layout keeps its turns: either a list field with the names of its
#: role and text fields, or one field per turn with that turn's role.
LAYOUTS = {
    "messages": {"list": "messages", "role": "role", "text": "content"},
    "conversations": {"list": "conversations", "role": "from", "text": "value"},
    "turns": {"list": "turns", "role": "speaker", "text": "text"},
    "prompt_response": {"fields": {"prompt": "user", "response": "assistant"}},
    "prompt_completion": {"fields": {"prompt": "user", "completion": "assistant"}},
    "question_answer": {"fields": {"question": "user", "answer": "assistant"}},
    "instruction": {"fields": {"instruction": "user", "output": "assistant"}},
    "instruction_input": {"fields": {"instruction": "system", "input": "user", "output": "assistant"}},
    "system_prompt": {"fields": {"system": "system", "prompt": "user", "response": "assistant"}},
}
ROLES = {"human": "user", "gpt": "assistant"}


def field_paths(value, path: str = "") -> set[str]:
    """Paths of all fields inside a parsed record; list items share one path."""
    if isinstance(value, dict):
        return {p for k, v in value.items() for p in (f"{path}.{k}", *field_paths(v, f"{path}.{k}"))}
    if isinstance(value, list):
        return {p for v in value for p in field_paths(v, f"{path}[]")}
    return set()


def _layout_paths(layout: dict) -> set[str]:
    if "fields" in layout:
        return {f".{name}" for name in layout["fields"]}
    return {f".{layout['list']}", *(f".{layout['list']}[].{layout[k]}" for k in ("role", "text"))}


def fingerprint(paths: set[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


KNOWN_PATHS = set().union(*map(_layout_paths, LAYOUTS.values()))
BY_FINGERPRINT = {fingerprint(_layout_paths(layout)): name for name, layout in LAYOUTS.items()}


def canonical_turns(record: str | bytes) -> tuple[str | None, list[tuple[str, str]]]:
    """Layout name and (role, text) turns of a JSON record.

    Fields that no layout uses do not count.  Null roles and texts are empty.
    A record that is no JSON object, or has an unknown layout, gives (None, []).
    """
    try:
        value = json.loads(record)
    except ValueError:
        return None, []
    name = BY_FINGERPRINT.get(fingerprint(field_paths(value) & KNOWN_PATHS))
    if name is None:
        return None, []
    layout = LAYOUTS[name]
    if "fields" in layout:
        turns = [(role, value[field]) for field, role in layout["fields"].items()]
    elif isinstance(value[layout["list"]], list):
        turns = [(ROLES.get(t.get(layout["role"]), t.get(layout["role"])), t.get(layout["text"]))
                 for t in value[layout["list"]] if isinstance(t, dict)]
    else:
        return None, []
    return name, [tuple("" if x is None else x if isinstance(x, str) else json.dumps(x) for x in t) for t in turns]


#: Marks of this template and of others that tokenizers may treat as control
#: strings: <|...|>, <s>, </s>, [INST], [/INST], <<SYS>> and <</SYS>>.
_MARK = r"(?=\||/?s>|/?INST\]|</?SYS>>)"
_ESCAPE, _UNESCAPE = re.compile(rf"([<\[])(\\*){_MARK}"), re.compile(rf"([<\[])\\(\\*){_MARK}")
_TURN = re.compile(r"<\|((?:[^|\\]|\\.)*)\|>\n(.*?)</s>\n", re.S)


def escape(text: str) -> str:
    """Put a backslash into every control string, and one more where some stand already."""
    return _ESCAPE.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1\2", text)


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[int], list[int]]:
    """The formatted text, and where the loss applies: start and end (in code
    points) of each assistant text."""
    parts, starts, ends, at = [], [], [], 0
    for role, text in turns:
        head, body = "<|" + re.sub(r"([|\\])", r"\\\1", role) + "|>\n", escape(text)
        if role == "assistant":
            starts.append(at + len(head))
            ends.append(at + len(head) + len(body))
        parts.append(f"{head}{body}</s>\n")
        at += len(parts[-1])
    return "".join(parts), starts, ends


def read_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """The (role, text) turns of a formatted text."""
    for match in _TURN.finditer(formatted):
        yield re.sub(r"\\(.)", r"\1", match[1], flags=re.S), unescape(match[2])


def format_chats(df: DataFrame, keep: list[str], record_col: str) -> DataFrame:
    """``keep`` columns, ``layout``, ``formatted`` and the loss mask of each JSON record.

    The mask is a list of starts and one of ends, in code points.  Records of an
    unknown layout, null ones included, stay in the result with a null layout
    and an empty text.
    """
    def run(records: list[bytes]) -> dict:
        out: dict[str, list] = {"layout": [], "formatted": [], "loss_starts": [], "loss_ends": []}
        for record in records:
            name, turns = canonical_turns(record)
            for key, value in zip(out, (name, *format_turns(turns))):
                out[key].append(value)
        return out

    return map_texts(df, keep, record_col, {"layout": "string", "formatted": "string", "loss_starts": "array<int>",
                                            "loss_ends": "array<int>"}, run)


def read_chats(df: DataFrame, keep: list[str]) -> DataFrame:
    """Digests of what formatted chats contain, read back from their text and mask.

    ``turns_sha256`` covers role, newline, text, newline per turn and
    ``loss_sha256`` all text under the loss mask, both unescaped.
    """
    def run(texts: list[bytes], starts: list[list[int]], ends: list[list[int]]) -> dict:
        out: dict[str, list] = {k: [] for k in ("n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")}
        for data, begin, end in zip(texts, starts, ends):
            text = data.decode("utf-8", "replace")
            turns = list(read_turns(text))
            loss = "".join(unescape(text[a:b]) for a, b in zip(begin, end))
            digest = hashlib.sha256("".join(f"{role}\n{body}\n" for role, body in turns).encode()).hexdigest()
            for key, value in zip(out, (len(turns), digest, len(loss), hashlib.sha256(loss.encode()).hexdigest(), len(text))):
                out[key].append(value)
        return out

    return map_texts(df, keep, "formatted", {"n_turns": "bigint", "turns_sha256": "string", "loss_chars": "bigint",
                                             "loss_sha256": "string", "formatted_chars": "bigint"}, run,
                     also=("loss_starts", "loss_ends"))
