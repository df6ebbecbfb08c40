"""A small sandboxed template language, compiled to Python closures.

Templates hold text, ``{{ expression }}`` and the statements ``for`` (with
``loop.first``, ``loop.last`` and ``loop.index``), ``if``/``elif``/``else`` and
``generation``, which marks what a model should learn to write. Expressions
have strings, whole numbers, ``true``, ``false``, ``none``, names, ``a.b`` and
``a['b']``, ``|filter``, ``~`` to join texts, ``== != in``, ``not``, ``and``
and ``or``. They reach only the values they are given: a dot looks up a key
and never an attribute, and there are no calls.

A template becomes a syntax tree, parts without names are evaluated once, and
each node turns into a closure. Rendering yields pieces of text lazily, so a
loop over an iterator never holds more than two of its values.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping

Piece = tuple[str, bool]  # text, and whether it is marked as generated

_TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.DOTALL)
_TOKEN = re.compile(r"""\s*(?:(?P<text>'[^']*'|"[^"]*")|(?P<number>\d+)|(?P<name>\w+)|(?P<sign>==|!=|[.|~()\[\]]))""")
_VALUES = {"true": True, "false": False, "none": None}
_KEYWORDS = {"in", "not", "and", "or", "if"}


class TemplateError(ValueError):
    """A template that can't be parsed."""


class _Expression:
    """Recursive descent over one expression; nodes are ("const", value) or (operator, parts...)."""

    def __init__(self, source: str, filters: Mapping[str, Callable]):
        self.filters, self.tokens, at = filters, [], 0
        while source[at:].strip():
            found = _TOKEN.match(source, at)
            if not found:
                raise TemplateError(f"unexpected text in expression: {source[at:].strip()!r}")
            self.tokens.append((found.lastgroup, found[found.lastgroup]))
            at = found.end()
        self.tokens.append(("end", ""))

    def take(self, *wanted: str) -> str | None:
        if self.tokens[0][0] != "text" and self.tokens[0][1] in wanted:
            return self.tokens.pop(0)[1]
        return None

    def need(self, sign: str) -> None:
        if not self.take(sign):
            raise TemplateError(f"expected {sign!r}, found {self.tokens[0][1]!r}")

    def whole(self):
        node = self.either()
        if self.tokens[0][0] != "end":
            raise TemplateError(f"unexpected {self.tokens[0][1]!r}")
        return node

    def either(self):
        node = self.both()
        while self.take("or"):
            node = _fold("or", node, self.both())
        return node

    def both(self):
        node = self.negated()
        while self.take("and"):
            node = _fold("and", node, self.negated())
        return node

    def negated(self):
        return _fold("not", self.negated()) if self.take("not") else self.compared()

    def compared(self):
        node = self.joined()
        while sign := self.take("==", "!=", "in"):
            node = _fold(sign, node, self.joined())
        return node

    def joined(self):
        node = self.value()
        while self.take("~"):
            node = _fold("~", node, self.value())
        return node

    def value(self):
        kind, token = self.tokens.pop(0)
        if kind == "text":
            node = ("const", token[1:-1])
        elif kind == "number":
            node = ("const", int(token))
        elif kind == "name" and token in _VALUES:
            node = ("const", _VALUES[token])
        elif kind == "name" and token not in _KEYWORDS:
            node = ("name", token)
        elif token == "(":
            node = self.either()
            self.need(")")
        else:
            raise TemplateError(f"unexpected {token!r}")
        while sign := self.take(".", "[", "|"):
            if sign == "[":
                node = _fold("item", node, self.either())
                self.need("]")
                continue
            kind, name = self.tokens.pop(0)
            if kind != "name" or sign == "|" and name not in self.filters:
                raise TemplateError(f"no such name: {name!r}")
            node = _fold("item", node, ("const", name)) if sign == "." else _fold(self.filters[name], node)
        return node


def _item(value, key):
    if isinstance(value, Mapping):
        return value.get(key)
    if isinstance(value, (list, tuple)) and isinstance(key, int):
        return value[key] if key < len(value) else None
    return None


def _text(value) -> str:
    return "" if value is None else str(value)


_APPLY = {"not": lambda a: not a, "==": lambda a, b: a == b, "!=": lambda a, b: a != b,
          "in": lambda a, b: b is not None and a in b, "~": lambda a, b: _text(a) + _text(b), "item": _item,
          "or": lambda a, b: a or b, "and": lambda a, b: a and b}


def _fold(operator, *parts):
    """A node, or its value if all parts are constant."""
    if all(p[0] == "const" for p in parts):
        return "const", _APPLY.get(operator, operator)(*(p[1] for p in parts))
    return operator, *parts


def _evaluator(node) -> Callable[[dict], object]:
    kind, parts = node[0], node[1:]
    if kind == "const":
        return lambda scope: parts[0]
    if kind == "name":
        return lambda scope: scope.get(parts[0])
    inner = [_evaluator(p) for p in parts]
    if kind == "or":
        return lambda scope: inner[0](scope) or inner[1](scope)
    if kind == "and":
        return lambda scope: inner[0](scope) and inner[1](scope)
    apply = _APPLY.get(kind, kind)
    return lambda scope: apply(*(f(scope) for f in inner))


class _Parser:
    def __init__(self, source: str, filters: Mapping[str, Callable]):
        self.filters, self.parts, at = filters, [], 0
        for tag in _TAG.finditer(source):
            self.parts += [("text", source[at:tag.start()]), ("value", tag[1]) if tag[1] is not None else ("do", tag[2].strip())]
            at = tag.end()
        self.parts.append(("text", source[at:]))

    def expression(self, source: str):
        return _Expression(source, self.filters).whole()

    def block(self, *ends: str) -> tuple[list, str]:
        """Nodes up to one of ``ends``, and that statement."""
        nodes = []
        while self.parts:
            kind, source = self.parts.pop(0)
            word = source.split(" ")[0]
            if kind == "do" and word in ends:
                return nodes, source
            node = self.node(kind, source, word)
            if node[0] == "text" and nodes and nodes[-1][0] == "text":
                node = ("text", nodes.pop()[1] + node[1])
            if node != ("text", ""):
                nodes.append(node)
        if ends:
            raise TemplateError(f"missing {ends[-1]}")
        return nodes, ""

    def node(self, kind: str, source: str, word: str) -> tuple:
        if kind == "text":
            return "text", source
        if kind == "value":
            value = self.expression(source)
            return ("text", _text(value[1])) if value[0] == "const" else ("value", value)
        if word == "generation":
            return "generation", self.block("endgeneration")[0]
        if word == "for" and (found := re.fullmatch(r"for\s+(\w+)\s+in\s+(.+)", source, re.DOTALL)):
            return "for", found[1], self.expression(found[2]), self.block("endfor")[0]
        if word == "if":
            return self.choice(source)
        raise TemplateError(f"unknown statement: {source!r}")

    def choice(self, source: str) -> tuple:
        """Tests with their blocks; blocks behind a constant test that fails are left out."""
        arms, test = [], self.expression(source[2:])
        while True:
            nodes, end = self.block("elif", "else", "endif")
            if test[0] != "const" or test[1]:
                arms.append((test, nodes))
            if end == "endif":
                return "if", arms
            test = ("const", True) if end == "else" else self.expression(end[4:])


def _renderer(nodes: list) -> Callable[[dict, bool], Iterator[Piece]]:
    """A closure that yields the pieces of a block."""
    steps = [_step(node) for node in nodes]

    def run(scope: dict, marked: bool) -> Iterator[Piece]:
        for step in steps:
            yield from step(scope, marked)

    return run


def _step(node: tuple) -> Callable[[dict, bool], Iterator[Piece]]:
    kind = node[0]
    if kind == "text":
        return lambda scope, marked: iter(((node[1], marked),))
    if kind == "value":
        value = _evaluator(node[1])
        return lambda scope, marked: iter(((_text(value(scope)), marked),))
    if kind == "generation":
        inner = _renderer(node[1])
        return lambda scope, marked: inner(scope, True)
    if kind == "if":
        arms = [(_evaluator(test), _renderer(block)) for test, block in node[1]]
        return lambda scope, marked: next((run(scope, marked) for test, run in arms if test(scope)), iter(()))
    name, values, body = node[1], _evaluator(node[2]), _renderer(node[3])

    def loop(scope: dict, marked: bool) -> Iterator[Piece]:
        rest, index, end = iter(values(scope) or ()), 0, object()
        value = next(rest, end)
        while value is not end:
            after, index = next(rest, end), index + 1
            yield from body(scope | {name: value, "loop": {"index": index, "first": index == 1, "last": after is end}}, marked)
            value = after

    return loop


def compile_template(source: str, filters: Mapping[str, Callable] | None = None) -> Callable[..., Iterator[Piece]]:
    """A function that takes the template's variables by name and yields its pieces."""
    run = _renderer(_Parser(source, filters or {}).block()[0])
    return lambda **scope: run(scope, False)
