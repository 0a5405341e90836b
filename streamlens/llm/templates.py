"""A small sandboxed template language for conversations, compiled to Python closures.

    {{ turn.text | escape }}                 output of a value, through filters
    {{ "### " ~ turn.role }}                 text constants and joining
    {% for turn in turns %} ... {% endfor %}
    {% if turn.role == "assistant" %} ... {% else %} ... {% endif %}   (also !=)
    {% generation %} ... {% endgeneration %}  marks what a model is to learn to write

A template sees only the values passed to it and the filters it was compiled with: it can
read fields of records, but neither call nor import anything.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, field

Filters = dict[str, Callable[[str], str]]
TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
TOKEN = re.compile(r"""\s*(?:("(?:[^"\\]|\\.)*")|([A-Za-z_]\w*(?:\.[A-Za-z_]\w*)*)|(==|!=|~|\|))""")
CLOSES = {"for": "endfor", "if": "endif", "generation": "endgeneration"}


class TemplateError(ValueError):
    """The template's source is malformed."""


@dataclass
class Constant:
    value: str


@dataclass
class Path:
    names: list[str]


@dataclass
class Joined:
    parts: list


@dataclass
class Filtered:
    value: object
    name: str


@dataclass
class Loop:
    name: str
    over: Path
    body: list


@dataclass
class Choice:
    left: object
    equal: bool
    right: object
    body: list
    otherwise: list = field(default_factory=list)


@dataclass
class Generation:
    body: list


def parse(source: str) -> list:
    """The syntax tree of a template: constants, value expressions and blocks."""
    root: list = []
    open_blocks: list[tuple[str, object]] = []
    into, at = root, 0
    for tag in TAG.finditer(source):
        if tag.start() > at:
            into.append(Constant(source[at : tag.start()]))
        at = tag.end()
        if tag[1] is not None:
            into.append(_expression(_tokens(tag[1])))
            continue
        word, *rest = tag[2].split(None, 1) or [""]
        if word in CLOSES:
            node = _block(word, rest[0] if rest else "")
            into.append(node)
            open_blocks.append((word, node, into))
            into = node.body
        elif word == "else" and open_blocks and open_blocks[-1][0] == "if" and into is open_blocks[-1][1].body:
            into = open_blocks[-1][1].otherwise
        elif open_blocks and word == CLOSES[open_blocks[-1][0]]:
            into = open_blocks.pop()[2]
        else:
            raise TemplateError(f"unexpected {tag[0]}")
    if open_blocks:
        raise TemplateError(f"{open_blocks[-1][0]} is not closed")
    if at < len(source):
        into.append(Constant(source[at:]))
    return root


def _tokens(text: str) -> list[tuple[str, str]]:
    found, at, text = [], 0, text.rstrip()
    while at < len(text):
        token = TOKEN.match(text, at)
        if not token:
            raise TemplateError(f"cannot read {text[at:]!r}")
        found.append((("text", "path", "sign")[token.lastindex - 1], token[token.lastindex]))
        at = token.end()
    return found


def _block(word: str, rest: str):
    tokens = _tokens(rest)
    if word == "generation" and not tokens:
        return Generation([])
    if word == "for" and [t for _, t in tokens[1:2]] == ["in"] and len(tokens) == 3 and "." not in tokens[0][1]:
        return Loop(tokens[0][1], Path(tokens[2][1].split(".")), [])
    signs = [i for i, (_, token) in enumerate(tokens) if token in ("==", "!=")]
    if word == "if" and len(signs) == 1:
        return Choice(_expression(tokens[: signs[0]]), tokens[signs[0]][1] == "==", _expression(tokens[signs[0] + 1 :]), [])
    raise TemplateError(f"malformed {word} {rest}".rstrip())


def _expression(tokens: list[tuple[str, str]]):
    """Operands joined by ``~``, each with its filters."""
    parts, wanted = [], True
    tokens = list(tokens)
    while tokens:
        kind, token = tokens.pop(0)
        if wanted and kind != "sign":
            parts.append(Path(token.split(".")) if kind == "path" else Constant(re.sub(r"\\(.)", lambda m: {"n": "\n", "t": "\t"}.get(m[1], m[1]), token[1:-1])))
            wanted = False
        elif not wanted and token == "~":
            wanted = True
        elif not wanted and token == "|" and tokens and tokens[0][0] == "path":
            parts[-1] = Filtered(parts[-1], tokens.pop(0)[1])
        else:
            raise TemplateError(f"unexpected {token}")
    if wanted:
        raise TemplateError("a value is missing")
    return parts[0] if len(parts) == 1 else Joined(parts)


def fold(node, filters: Filters):
    """The same tree with everything worked out that needs no conversation."""
    if isinstance(node, list):
        out: list = []
        for child in (fold(n, filters) for n in node):
            for part in child if isinstance(child, list) else [child]:
                if isinstance(part, Constant) and out and isinstance(out[-1], Constant):
                    out[-1] = Constant(out[-1].value + part.value)
                else:
                    out.append(part)
        return out
    if isinstance(node, Joined):
        parts = fold(node.parts, filters)
        return parts[0] if len(parts) == 1 else Joined(parts)
    if isinstance(node, Filtered):
        if node.name not in filters:
            raise TemplateError(f"no filter {node.name}")
        value = fold(node.value, filters)
        return Constant(filters[node.name](value.value)) if isinstance(value, Constant) else Filtered(value, node.name)
    if isinstance(node, Loop):
        return Loop(node.name, node.over, fold(node.body, filters))
    if isinstance(node, Generation):
        return Generation(fold(node.body, filters))
    if isinstance(node, Choice):
        left, right = fold(node.left, filters), fold(node.right, filters)
        if isinstance(left, Constant) and isinstance(right, Constant):
            return fold(node.body if (left.value == right.value) == node.equal else node.otherwise, filters)
        return Choice(left, node.equal, right, fold(node.body, filters), fold(node.otherwise, filters))
    return node


class Output:
    """Text so far, and the character spans written inside generation marks."""

    def __init__(self):
        self.parts: list[str] = []
        self.length = 0
        self.spans: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


def _value(node, filters: Filters) -> Callable[[dict], object]:
    if isinstance(node, Constant):
        return lambda names: node.value
    if isinstance(node, Joined):
        parts = [_value(part, filters) for part in node.parts]
        return lambda names: "".join(str(part(names)) for part in parts)
    if isinstance(node, Filtered):
        inner, change = _value(node.value, filters), filters[node.name]
        return lambda names: change(inner(names))

    def look_up(names: dict):
        value = names
        for name in node.names:
            value = value[name]
        return value

    return look_up


def _writer(node, filters: Filters) -> Callable[[dict, Output], None]:
    if isinstance(node, list):
        steps = [_writer(child, filters) for child in node]

        def run(names: dict, out: Output) -> None:
            for step in steps:
                step(names, out)

        return run
    if isinstance(node, Loop):
        over, body = _value(node.over, filters), _writer(node.body, filters)

        def repeat(names: dict, out: Output) -> None:
            for item in over(names):
                body({**names, node.name: item}, out)

        return repeat
    if isinstance(node, Choice):
        left, right = _value(node.left, filters), _value(node.right, filters)
        body, otherwise = _writer(node.body, filters), _writer(node.otherwise, filters)
        return lambda names, out: (body if (left(names) == right(names)) == node.equal else otherwise)(names, out)
    if isinstance(node, Generation):
        inner = _writer(node.body, filters)

        def mark(names: dict, out: Output) -> None:
            start = out.length
            inner(names, out)
            out.spans.append((start, out.length))

        return mark
    value = _value(node, filters)
    return lambda names, out: out.write(str(value(names)))


def compile_template(source: str, filters: Filters) -> Callable[[dict], tuple[str, list[tuple[int, int]]]]:
    """A function from named values to the rendered text and its generation spans."""
    write = _writer(fold(parse(source), filters), filters)

    def render(names: dict) -> tuple[str, list[tuple[int, int]]]:
        out = Output()
        write(names, out)
        return "".join(out.parts), out.spans

    return render
