"""A small sandboxed template language for chat formats, compiled to Python closures.

A template sees only the variables it is given: strings, and lists of mappings
from names to strings.  It has

* ``{{ expression }}``: text, variables (``turn.text``), ``+``, ``==``, and
  filters after ``|``, which are the functions handed to the compiler;
* ``{% for x in list %} ... {% endfor %}``;
* ``{% if expression %} ... {% else %} ... {% endif %}``;
* ``{% generation %} ... {% endgeneration %}`` around what a model should learn.

The source becomes a syntax tree, constant parts of which are computed once,
and the tree becomes nested closures.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from typing import Any

Filters = Mapping[str, Callable[[str], str]]
Node = tuple
_TAG = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.S)
_TOKEN = re.compile(r"""\s*(?:("(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*')|([A-Za-z_]\w*(?:\.[A-Za-z_]\w*)*)|(==|[+|()]))""")
_ESCAPES = {"n": "\n", "t": "\t"}


class TemplateError(ValueError):
    """The template is malformed or names something it may not use."""


class _Expression:
    """Parses one expression; the lowest precedence first: ``==``, ``+``, ``|``."""

    def __init__(self, source: str, filters: Filters) -> None:
        self.tokens, self.filters, at = [], filters, 0
        source = source.strip()
        while at < len(source):
            found = _TOKEN.match(source, at)
            if not found:
                raise TemplateError(f"unexpected text in expression: {source[at:]!r}")
            self.tokens.append((found.lastindex, found[found.lastindex]))
            at = found.end()

    def take(self, symbol: str) -> bool:
        if self.tokens[:1] == [(3, symbol)]:
            self.tokens.pop(0)
            return True
        return False

    def parse(self) -> Node:
        node = self.equality()
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[0][1]!r}")
        return node

    def equality(self) -> Node:
        node = self.sum()
        while self.take("=="):
            node = ("equal", node, self.sum())
        return node

    def sum(self) -> Node:
        node = self.filtered()
        while self.take("+"):
            node = ("add", node, self.filtered())
        return node

    def filtered(self) -> Node:
        node = self.value()
        while self.take("|"):
            kind, name = self.tokens.pop(0) if self.tokens else (0, "")
            if kind != 2 or name not in self.filters:
                raise TemplateError(f"unknown filter {name!r}")
            node = ("filter", name, node)
        return node

    def value(self) -> Node:
        if self.take("("):
            node = self.equality()
            if not self.take(")"):
                raise TemplateError("missing )")
            return node
        kind, token = self.tokens.pop(0) if self.tokens else (0, "")
        if kind == 1:
            return ("const", re.sub(r"\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), token[1:-1], flags=re.S))
        if kind == 2:
            return ("name", tuple(token.split(".")))
        raise TemplateError("a value is missing")


def parse(source: str, filters: Filters) -> list[Node]:
    """The syntax tree of a template."""
    stack: list[tuple[str, list[Node], Any]] = [("", [], None)]
    for part in _TAG.split(source):
        body = stack[-1][1]
        if part.startswith("{{"):
            body.append(("print", _Expression(part[2:-2], filters).parse()))
        elif part.startswith("{%"):
            word, _, rest = part[2:-2].strip().partition(" ")
            if word == "for":
                head = re.fullmatch(r"([A-Za-z_]\w*)\s+in\s+([A-Za-z_]\w*)", rest.strip())
                if not head:
                    raise TemplateError(f"malformed loop: {rest!r}")
                stack.append(("for", [], head.groups()))
            elif word == "if":
                stack.append(("if", [], _Expression(rest, filters).parse()))
            elif word == "else" and stack[-1][0] == "if":
                stack.append(("else", [], None))
            elif word == "generation":
                stack.append(("generation", [], None))
            elif word in ("endfor", "endif", "endgeneration"):
                other: list[Node] = []
                if word == "endif" and stack[-1][0] == "else":
                    other = stack.pop()[1]
                kind, inner, head = stack.pop()
                if kind != word[3:]:
                    raise TemplateError(f"{word} closes {kind or 'nothing'}")
                stack[-1][1].append((kind, head, inner, other))
            else:
                raise TemplateError(f"unknown tag {word!r}")
        elif part:
            body.append(("print", ("const", part)))
    if len(stack) != 1:
        raise TemplateError(f"{stack[-1][0]} is not closed")
    return stack[0][1]


def _fold_value(node: Node, filters: Filters) -> Node:
    kind = node[0]
    if kind == "filter":
        inner = _fold_value(node[2], filters)
        return ("const", filters[node[1]](inner[1])) if inner[0] == "const" else (kind, node[1], inner)
    if kind in ("add", "equal"):
        a, b = (_fold_value(n, filters) for n in node[1:])
        if a[0] == b[0] == "const":
            return ("const", a[1] + b[1] if kind == "add" else a[1] == b[1])
        return (kind, a, b)
    return node


def fold(nodes: list[Node], filters: Filters) -> list[Node]:
    """Compute constant expressions, choose constant branches and join neighbouring text."""
    out: list[Node] = []
    for node in nodes:
        if node[0] == "print":
            value = _fold_value(node[1], filters)
            if value[0] == "const" and out and out[-1][0] == "print" and out[-1][1][0] == "const":
                out[-1] = ("print", ("const", out[-1][1][1] + value[1]))
            else:
                out.append(("print", value))
            continue
        kind, head, inner, other = node
        if kind == "if":
            head = _fold_value(head, filters)
            if head[0] == "const":
                out += fold(inner if head[1] else other, filters)
                continue
        out.append((kind, head, fold(inner, filters), fold(other, filters)))
    return out


class Output:
    """Text written so far and the spans, in characters, that a model should learn."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.length = 0
        self.learn: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


def _value(node: Node, filters: Filters) -> Callable[[dict], Any]:
    kind = node[0]
    if kind == "const":
        return lambda names, text=node[1]: text
    if kind == "name":
        def look_up(names: dict, path: tuple = node[1]) -> Any:
            found = names
            for step in path:
                if not isinstance(found, Mapping) or step not in found:
                    raise TemplateError(f"{'.'.join(path)} is not given")
                found = found[step]
            return found
        return look_up
    if kind == "filter":
        change, inner = filters[node[1]], _value(node[2], filters)
        return lambda names: change(inner(names))
    a, b = _value(node[1], filters), _value(node[2], filters)
    return (lambda names: a(names) + b(names)) if kind == "add" else (lambda names: a(names) == b(names))


def _writer(nodes: list[Node], filters: Filters) -> Callable[[dict, Output], None]:
    steps = [_step(node, filters) for node in nodes]

    def run(names: dict, out: Output) -> None:
        for step in steps:
            step(names, out)
    return run


def _step(node: Node, filters: Filters) -> Callable[[dict, Output], None]:
    if node[0] == "print":
        value = _value(node[1], filters)
        return lambda names, out: out.write(value(names))
    kind, head, inner, other = node
    body, otherwise = _writer(inner, filters), _writer(other, filters)
    if kind == "if":
        test = _value(head, filters)
        return lambda names, out: (body if test(names) else otherwise)(names, out)
    if kind == "generation":
        def learn(names: dict, out: Output) -> None:
            start = out.length
            body(names, out)
            out.learn.append((start, out.length))
        return learn

    def loop(names: dict, out: Output) -> None:
        for item in names[head[1]]:
            body({**names, head[0]: item}, out)
    return loop


def compile_template(source: str, filters: Filters) -> Callable[[dict], tuple[str, list[tuple[int, int]]]]:
    """A function from variables to the rendered text and its spans to learn."""
    run = _writer(fold(parse(source, filters), filters), filters)

    def render(names: dict) -> tuple[str, list[tuple[int, int]]]:
        out = Output()
        run(names, out)
        return "".join(out.parts), out.learn
    return render
