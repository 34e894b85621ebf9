"""A small, sandboxed template language for chat formats, compiled to Python closures.

    {% for m in messages %}<|{{ m.role }}|>
    {% if m.role == 'assistant' %}{% generation %}{{ m.text | escape }}{% endgeneration %}{% endif %}{% endfor %}

* ``{{ expression }}`` writes a value,
* ``{% for x in list %}``, ``{% if %}``, ``{% elif %}``, ``{% else %}`` control what is written,
* ``{% generation %}`` marks text that a model should learn to produce.

Expressions know names, ``.field``, text and whole numbers, ``+``, ``==``, ``!=``,
``not``, ``and``, ``or``, brackets and the filters given to ``compile_template``.
They reach mapping keys only, never Python attributes, calls or imports.
Parsing gives a syntax tree of tuples; ``fold`` computes its constant parts and
joins neighbouring text before the closures are made.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping

PARTS = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.DOTALL)
WORDS = re.compile(r"""\s*(?:("(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*')|(\d+)|([A-Za-z_]\w*)|(==|!=|[().|+]))""")
ESCAPES = {"n": "\n", "t": "\t"}
RESERVED = {"and", "or", "not", "in"}

#: Closures get the values by name and the output so far, a list of (text, whether to learn it).
Writer = Callable[[dict, list], None]


class TemplateError(ValueError):
    """The template doesn't follow the language, or a value it names is missing."""


class _Expression:
    """Recursive descent over the words of one expression."""

    def __init__(self, source: str):
        self.words: list[tuple[str, str]] = []
        at, source = 0, source.strip()
        while at < len(source):
            match = WORDS.match(source, at)
            if not match:
                raise TemplateError(f"can't read {source[at:]!r}")
            kind = ("text", "number", "name", "sign")[match.lastindex - 1]
            self.words.append((kind, match[match.lastindex]))
            at = match.end()
        self.at = 0

    def next_is(self, *values: str) -> str | None:
        if self.at < len(self.words) and self.words[self.at][0] in ("sign", "name") and self.words[self.at][1] in values:
            self.at += 1
            return self.words[self.at - 1][1]
        return None

    def whole(self) -> tuple:
        found = self.either()
        if self.at < len(self.words):
            raise TemplateError(f"unexpected {self.words[self.at][1]!r}")
        return found

    def either(self) -> tuple:
        left = self.both()
        while self.next_is("or"):
            left = ("or", left, self.both())
        return left

    def both(self) -> tuple:
        left = self.negated()
        while self.next_is("and"):
            left = ("and", left, self.negated())
        return left

    def negated(self) -> tuple:
        return ("not", self.negated()) if self.next_is("not") else self.compared()

    def compared(self) -> tuple:
        left = self.joined()
        while sign := self.next_is("==", "!="):
            left = (sign, left, self.joined())
        return left

    def joined(self) -> tuple:
        left = self.filtered()
        while self.next_is("+"):
            left = ("+", left, self.filtered())
        return left

    def filtered(self) -> tuple:
        found = self.single()
        while sign := self.next_is(".", "|"):
            found = ("field" if sign == "." else "filter", found, self.name())
        return found

    def name(self) -> str:
        if self.at >= len(self.words) or self.words[self.at][0] != "name" or self.words[self.at][1] in RESERVED:
            raise TemplateError("a name is missing")
        self.at += 1
        return self.words[self.at - 1][1]

    def single(self) -> tuple:
        if self.next_is("("):
            found = self.either()
            if not self.next_is(")"):
                raise TemplateError("a bracket isn't closed")
            return found
        kind, word = self.words[self.at] if self.at < len(self.words) else ("", "")
        if kind in ("text", "number"):
            self.at += 1
            return ("value", int(word) if kind == "number" else re.sub(r"\\(.)", lambda m: ESCAPES.get(m[1], m[1]), word[1:-1]))
        return ("get", self.name())


def parse(source: str) -> tuple:
    """The syntax tree of a template."""
    pieces: list[tuple[str, str]] = []
    at = 0
    for match in PARTS.finditer(source):
        pieces += [("text", source[at : match.start()]), ("write", match[1]) if match[1] is not None else ("tag", match[2].strip())]
        at = match.end()
    pieces.append(("text", source[at:]))
    pieces.reverse()

    def body(*ends: str) -> tuple[tuple, str]:
        found: list[tuple] = []
        while pieces:
            kind, content = pieces.pop()
            if kind == "text":
                found.append(("value", content))
                continue
            if kind == "write":
                found.append(_Expression(content).whole())
                continue
            word, _, rest = content.partition(" ")
            if word in ends:
                return ("all", *found), content
            if word == "for":
                names = re.fullmatch(r"([A-Za-z_]\w*)\s+in\s+(.*)", rest.strip(), re.DOTALL)
                if not names:
                    raise TemplateError(f"can't read {content!r}")
                found.append(("for", names[1], _Expression(names[2]).whole(), body("endfor")[0]))
            elif word == "if":
                found.append(choice(rest))
            elif word == "generation":
                found.append(("learn", body("endgeneration")[0]))
            else:
                raise TemplateError(f"unexpected {content!r}")
        if ends:
            raise TemplateError(f"{ends[-1]!r} is missing")
        return ("all", *found), ""

    def choice(condition: str) -> tuple:
        test = _Expression(condition).whole()
        then, end = body("elif", "else", "endif")
        word, _, rest = end.partition(" ")
        other = choice(rest) if word == "elif" else body("endif")[0] if word == "else" else ("all",)
        return ("if", test, then, other)

    return body()[0]


def _apply(kind: str, values: list, filters: Mapping[str, Callable]) -> object:
    if kind == "+":
        return values[0] + values[1] if isinstance(values[0], int) and isinstance(values[1], int) else f"{values[0]}{values[1]}"
    if kind in ("==", "!="):
        return (values[0] == values[1]) == (kind == "==")
    return not values[0]


def fold(tree: tuple, filters: Mapping[str, Callable]) -> tuple:
    """The same tree with constant parts computed, constant choices taken and neighbouring text joined."""
    kind = tree[0]
    if kind in ("value", "get"):
        return tree
    if kind == "all":
        joined: list[tuple] = []
        for part in tree[1:]:
            part = fold(part, filters)
            for one in part[1:] if part[0] == "all" else (part,):
                if one[0] == "value" and joined and joined[-1][0] == "value":
                    joined[-1] = ("value", f"{joined[-1][1]}{one[1]}")
                elif one != ("value", ""):
                    joined.append(one)
        return ("all", *joined)
    if kind == "for":
        return (kind, tree[1], fold(tree[2], filters), fold(tree[3], filters))
    if kind in ("field", "filter"):
        inner = fold(tree[1], filters)
        if kind == "filter" and tree[2] not in filters:
            raise TemplateError(f"no filter {tree[2]!r}")
        return ("value", filters[tree[2]](inner[1])) if kind == "filter" and inner[0] == "value" else (kind, inner, tree[2])
    parts = [fold(part, filters) for part in tree[1:]]
    if kind in ("if", "and", "or") and parts[0][0] == "value":
        if kind == "if":
            return parts[1] if parts[0][1] else parts[2]
        return parts[1] if bool(parts[0][1]) == (kind == "and") else parts[0]
    if kind in ("+", "==", "!=", "not") and all(part[0] == "value" for part in parts):
        return ("value", _apply(kind, [part[1] for part in parts], filters))
    return (kind, *parts)


def _value(tree: tuple, filters: Mapping[str, Callable]) -> Callable[[dict], object]:
    """A closure that computes an expression from the values by name."""
    kind = tree[0]
    if kind == "value":
        return lambda names: tree[1]
    if kind == "get":

        def get(names: dict) -> object:
            if tree[1] not in names:
                raise TemplateError(f"no value {tree[1]!r}")
            return names[tree[1]]

        return get
    if kind in ("field", "filter"):
        inner, name = _value(tree[1], filters), tree[2]
        if kind == "filter":
            function = filters[name]
            return lambda names: function(inner(names))

        def field(names: dict) -> object:
            holder = inner(names)
            if not isinstance(holder, Mapping) or name not in holder:
                raise TemplateError(f"no field {name!r}")
            return holder[name]

        return field
    parts = [_value(part, filters) for part in tree[1:]]
    if kind == "and":
        return lambda names: parts[0](names) and parts[1](names)
    if kind == "or":
        return lambda names: parts[0](names) or parts[1](names)
    return lambda names: _apply(kind, [part(names) for part in parts], filters)


def _writer(tree: tuple, filters: Mapping[str, Callable], learn: bool) -> Writer:
    """A closure that writes a part of the tree."""
    kind = tree[0]
    if kind == "all":
        writers = [_writer(part, filters, learn) for part in tree[1:]]

        def write_all(names: dict, out: list) -> None:
            for write in writers:
                write(names, out)

        return write_all
    if kind == "for":
        name, items, inside = tree[1], _value(tree[2], filters), _writer(tree[3], filters, learn)

        def write_each(names: dict, out: list) -> None:
            for item in items(names):
                inside({**names, name: item}, out)

        return write_each
    if kind == "if":
        test, then, other = _value(tree[1], filters), _writer(tree[2], filters, learn), _writer(tree[3], filters, learn)
        return lambda names, out: (then if test(names) else other)(names, out)
    if kind == "learn":
        return _writer(tree[1], filters, True)
    value = _value(tree, filters)
    return lambda names, out: out.append((str(value(names)), learn))


def compile_template(source: str, filters: Mapping[str, Callable] | None = None) -> Callable[..., tuple[str, list[tuple[int, int]]]]:
    """A function from named values to the rendered text and the spans marked for learning.

    Each ``{{ }}`` or stretch of text inside a generation marker is a span of its own; empty ones are left out.
    """
    filters = filters or {}
    write = _writer(fold(parse(source), filters), filters, False)

    def render(**names: object) -> tuple[str, list[tuple[int, int]]]:
        out: list[tuple[str, bool]] = []
        write(names, out)
        spans, at = [], 0
        for text, learn in out:
            if learn and text:
                spans.append((at, at + len(text)))
            at += len(text)
        return "".join(text for text, _ in out), spans

    return render
