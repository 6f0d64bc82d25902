"""Compiles chat templates and renders conversations with the places that a model learns from.

A template is text with expressions and blocks::

    {{ expression }}
    {% for name in expression %} ... {% endfor %}            # loop.index, loop.first and loop.last inside
    {% if expression %} ... {% elif expression %} ... {% else %} ... {% endif %}
    {% generation %} ... {% endgeneration %}                 # what the model should have said

Expressions know names, fields (``message.role``), text, numbers, ``+``, comparisons, ``in``, ``and``, ``or``, ``not``,
``a if b else c`` and the functions in ``FUNCTIONS``. Nothing else of Python can be reached: a field is a key of the data, never
an attribute of an object.

The template is parsed into a syntax tree, constant parts are computed once, and each node becomes a Python closure. Closures are
generators, so a conversation of any length is rendered and written turn by turn.

``<|`` opens a control string. Texts and roles may contain it, so ``escape`` puts a backslash between the two characters (one more if there are
some already) and ``unescape`` takes it out again.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Marks each turn; the model learns the assistant's texts. With ``ask`` set, it ends where the assistant should go on.
TURNS = ("{% for message in messages %}<|im_start|>{{ escape(message.role) }}<|im_sep|>"
         "{% if message.role == 'assistant' %}{% generation %}{{ escape(message.text) }}{% endgeneration %}"
         "{% else %}{{ escape(message.text) }}{% endif %}<|im_end|>{% endfor %}"
         "{% if ask %}<|im_start|>assistant<|im_sep|>{% endif %}")


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


FUNCTIONS = {"escape": escape, "strip": str.strip, "lower": str.lower, "upper": str.upper, "length": len}
_COMPARISONS = {ast.Eq: operator.eq, ast.NotEq: operator.ne, ast.Lt: operator.lt, ast.LtE: operator.le, ast.Gt: operator.gt,
                ast.GtE: operator.ge, ast.In: lambda a, b: a in b, ast.NotIn: lambda a, b: a not in b}

#: Rendered text and whether the model should have said it.
Piece = tuple[str, bool]


class TemplateError(ValueError):
    """Raised for a template that cannot be parsed or uses what templates may not use."""


@dataclass(frozen=True)
class Constant:
    value: object


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Apply:
    """A function of other expressions."""
    function: Callable
    arguments: tuple


@dataclass(frozen=True)
class Choice:
    """The value or blocks of the first case whose condition holds; used by conditional expressions and ``if``."""
    cases: tuple[tuple, ...]
    otherwise: object


@dataclass(frozen=True)
class Loop:
    name: str
    items: object
    body: tuple


@dataclass(frozen=True)
class Generation:
    body: tuple


# -- parsing ---------------------------------------------------------------------------------------

def _field(value: object, key: str) -> object:
    if not isinstance(value, dict):
        raise TemplateError(f"{key!r} is not a field of a {type(value).__name__}")
    return value.get(key)


def _all(*values):
    return reduce(lambda a, b: a and b, values)


def _any(*values):
    return reduce(lambda a, b: a or b, values)


def _add(a, b):
    if type(a) is not type(b) or not isinstance(a, (str, int)):
        raise TemplateError("+ joins two texts or adds two numbers")
    return a + b


def _applied(function: Callable, *arguments) -> Constant | Apply:
    """A function call; one of constants is computed here."""
    if all(isinstance(a, Constant) for a in arguments):
        return Constant(function(*(a.value for a in arguments)))
    return Apply(function, arguments)


def parse_expression(text: str):
    """The syntax tree of an expression, with constant parts computed."""
    def convert(node: ast.AST):
        match node:
            case ast.Constant(value=str() | int() | None):
                return Constant(node.value)
            case ast.Name():
                return Name(node.id)
            case ast.Attribute():
                return _applied(_field, convert(node.value), Constant(node.attr))
            case ast.BinOp(op=ast.Add()):
                return _applied(_add, convert(node.left), convert(node.right))
            case ast.UnaryOp(op=ast.Not()):
                return _applied(operator.not_, convert(node.operand))
            case ast.BoolOp():
                return _applied(_all if isinstance(node.op, ast.And) else _any, *map(convert, node.values))
            case ast.Compare(ops=[op]) if type(op) in _COMPARISONS:
                return _applied(_COMPARISONS[type(op)], convert(node.left), convert(node.comparators[0]))
            case ast.IfExp():
                return _chosen(((convert(node.test), convert(node.body)),), convert(node.orelse))
            case ast.Call(func=ast.Name(), keywords=[]) if node.func.id in FUNCTIONS:
                return _applied(FUNCTIONS[node.func.id], *map(convert, node.args))
        raise TemplateError(f"not allowed in a template: {ast.unparse(node)}")

    try:
        return convert(ast.parse(text.strip(), mode="eval").body)
    except SyntaxError as error:
        raise TemplateError(f"cannot read {text.strip()!r}") from error


def _chosen(cases: tuple, otherwise):
    """A choice without the cases that a constant condition decides."""
    kept = []
    for condition, value in cases:
        if not isinstance(condition, Constant):
            kept.append((condition, value))
        elif condition.value:
            otherwise = value
            break
    return Choice(tuple(kept), otherwise) if kept else otherwise


def parse(template: str) -> tuple:
    """The syntax tree of a template: a tuple of blocks, with neighbouring constant texts joined."""
    pieces = re.split(r"(\{\{.*?\}\}|\{%.*?%\})", template, flags=re.S)
    at = 0

    def body(*closing: str) -> tuple[tuple, str]:
        """Blocks up to one of the closing tags, and that tag."""
        nonlocal at
        blocks: list = []
        while at < len(pieces):
            piece = pieces[at]
            at += 1
            if piece.startswith("{%"):
                tag = piece[2:-2].strip()
                word, _, rest = tag.partition(" ")
                if word in closing:
                    return _joined(blocks), tag
                blocks += block(word, rest)
            elif piece:
                blocks.append(parse_expression(piece[2:-2]) if piece.startswith("{{") else Constant(piece))
        if closing:
            raise TemplateError(f"{closing[-1]} is missing")
        return _joined(blocks), ""

    def block(word: str, rest: str) -> tuple:
        if word == "generation" and not rest:
            return (Generation(body("endgeneration")[0]),)
        if word == "for" and (loop := re.fullmatch(r"(\w+)\s+in\s+(.+)", rest, re.S)):
            return (Loop(loop[1], parse_expression(loop[2]), body("endfor")[0]),)
        if word == "if" and rest:
            cases, otherwise, tag = [], (), f"elif {rest}"
            while tag.startswith("elif"):
                condition = parse_expression(tag[4:])
                inside, tag = body("elif", "else", "endif")
                cases.append((condition, inside))
            if tag == "else":
                otherwise, _ = body("endif")
            chosen = _chosen(tuple(cases), otherwise)
            return chosen if isinstance(chosen, tuple) else (chosen,)
        raise TemplateError(f"unknown tag: {word} {rest}")

    return body()[0]


def _joined(blocks: list) -> tuple:
    out: list = []
    for block in blocks:
        if isinstance(block, Constant):
            text = _shown(block.value)
            if out and isinstance(out[-1], Constant):
                text = out.pop().value + text
            block = Constant(text)
        out.append(block)
    return tuple(out)


def _shown(value: object) -> str:
    return "" if value is None else str(value)


# -- generating closures ---------------------------------------------------------------------------

def _value(node) -> Callable[[dict], object]:
    """A closure that computes an expression from the names in scope."""
    match node:
        case Constant():
            return lambda scope: node.value
        case Name():
            return lambda scope: scope.get(node.name)
        case Choice():
            cases, otherwise = [(_value(c), _value(v)) for c, v in node.cases], _value(node.otherwise)
            return lambda scope: next((value for condition, value in cases if condition(scope)), otherwise)(scope)
    function, arguments = node.function, [_value(a) for a in node.arguments]
    if len(arguments) == 1:
        only = arguments[0]
        return lambda scope: function(only(scope))
    return lambda scope: function(*[a(scope) for a in arguments])


def _blocks(nodes: tuple) -> Callable[[dict], Iterator[Piece]]:
    parts = [_block(node) for node in nodes]

    def render(scope: dict) -> Iterator[Piece]:
        for part in parts:
            yield from part(scope)
    return render


def _block(node) -> Callable[[dict], Iterable[Piece]]:
    """A closure that renders a block."""
    match node:
        case Constant():
            rendered = ((node.value, False),)
            return lambda scope: rendered
        case Loop():
            items, inside = _value(node.items), _blocks(node.body)

            def loop(scope: dict) -> Iterator[Piece]:
                coming, end = iter(items(scope) or ()), object()
                item, index = next(coming, end), 1
                while item is not end:
                    following = next(coming, end)
                    state = {"index": index, "first": index == 1, "last": following is end}
                    yield from inside(scope | {node.name: item, "loop": state})
                    item, index = following, index + 1
            return loop
        case Generation():
            inside = _blocks(node.body)
            return lambda scope: ((text, True) for text, _ in inside(scope))
        case Choice(cases=((_, tuple()), *_)):
            cases, otherwise = [(_value(c), _blocks(b)) for c, b in node.cases], _blocks(node.otherwise)
            return lambda scope: next((inside for condition, inside in cases if condition(scope)), otherwise)(scope)
    value = _value(node)
    return lambda scope: ((_shown(value(scope)), False),)


def compiled(template: str = TURNS) -> Callable[..., Iterator[Piece]]:
    """A function that renders the template from named values, piece by piece."""
    render = _blocks(parse(template))
    return lambda **values: render(values)
