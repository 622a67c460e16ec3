"""Chat templates: a small sandboxed template language, compiled to Python closures.

A template holds plain text, `{{ value | filter }}`, `{% for x in list %}`, `{% if value %}`
with `{% else %}`, and `{% generation %}` around what a model should learn to write. Values
are names, `a.b` lookups in dictionaries, quoted strings, and sums of these joined by `~`
or compared by `==`. A template can reach the data it is given and nothing else.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHAT_TEMPLATE = (
    "{% for turn in turns %}{{ '<|im_start|>' ~ turn.role | head }}{{ '\\n' }}"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | guard }}{% endgeneration %}"
    "{% else %}{{ turn.text | guard }}{% endif %}{{ '<|im_end|>' ~ '\\n' }}{% endfor %}"
)
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.S)


def guard(text: str) -> str:
    """Break up control strings: every `<|`, with any backslashes between, gets one backslash more."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unguard(text: str) -> str:
    """Undo `guard`."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def head(text: str) -> str:
    """A guarded text on one line."""
    return guard(text.replace("\\", "\\\\").replace("\n", "\\n"))


def unhead(text: str) -> str:
    """Undo `head`."""
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unguard(text))


FILTERS: dict[str, Callable[[str], str]] = {"guard": guard, "head": head, "upper": str.upper, "trim": str.strip}


class TemplateError(ValueError):
    """The template is malformed, or asks for something that is not there."""


@dataclass(frozen=True)
class Constant:
    value: object


@dataclass(frozen=True)
class Lookup:
    path: tuple[str, ...]


@dataclass(frozen=True)
class Joined:
    left: object
    right: object


@dataclass(frozen=True)
class Equal:
    left: object
    right: object


@dataclass(frozen=True)
class Filtered:
    value: object
    name: str


@dataclass(frozen=True)
class Output:
    value: object


@dataclass
class Block:
    kind: str
    variable: str = ""
    value: object = None
    body: list = field(default_factory=list)
    otherwise: list = field(default_factory=list)


_VALUE_TOKEN = re.compile(r"\s*(?:('(?:[^'\\]|\\.)*')|([A-Za-z_]\w*(?:\.[A-Za-z_]\w*)*)|(==|~|\|))")


def parse_value(source: str) -> object:
    """Syntax tree of a value. `|` binds closest, then `~`, then `==`."""
    tokens, at = [], 0
    while source[at:].strip():
        if not (m := _VALUE_TOKEN.match(source, at)):
            raise TemplateError(f"cannot read {source[at:].strip()!r}")
        tokens.append(m)
        at = m.end()
    tokens.reverse()

    def single() -> object:
        if not tokens or tokens[-1][3]:
            raise TemplateError(f"a value is missing in {source!r}")
        m = tokens.pop()
        value = Constant(re.sub(r"\\(.)", lambda e: "\n" if e[1] == "n" else e[1], m[1][1:-1])) if m[1] else Lookup(tuple(m[2].split(".")))
        while tokens and tokens[-1][3] == "|":
            tokens.pop()
            name = tokens.pop()[2] if tokens else None
            if name not in FILTERS:
                raise TemplateError(f"no filter {name!r}")
            value = Filtered(value, name)
        return value

    def chain(operator: str, node: type, part: Callable[[], object]) -> object:
        value = part()
        while tokens and tokens[-1][3] == operator:
            tokens.pop()
            value = node(value, part())
        return value

    tree = chain("==", Equal, lambda: chain("~", Joined, single))
    if tokens:
        raise TemplateError(f"unexpected {tokens[-1][0].strip()!r} in {source!r}")
    return tree


def parse(template: str) -> list:
    """Syntax tree of a template: a list of outputs and blocks."""
    root = Block("template")
    open_blocks, targets = [root], [root.body]
    for part in re.split(r"(\{\{.*?\}\}|\{%.*?%\})", template, flags=re.S):
        if part.startswith("{{"):
            targets[-1].append(Output(parse_value(part[2:-2])))
        elif part.startswith("{%"):
            word, _, rest = part[2:-2].strip().partition(" ")
            if word == "for" and (m := re.fullmatch(r"\s*([A-Za-z_]\w*)\s+in\s+(.+)", rest)):
                block = Block("for", m[1], parse_value(m[2]))
            elif word == "if":
                block = Block("if", value=parse_value(rest))
            elif word == "generation":
                block = Block("generation")
            elif word == "else" and open_blocks[-1].kind == "if" and targets[-1] is open_blocks[-1].body:
                targets[-1] = open_blocks[-1].otherwise
                continue
            elif word == f"end{open_blocks[-1].kind}":
                open_blocks.pop()
                targets.pop()
                continue
            else:
                raise TemplateError(f"unexpected {part!r}")
            targets[-1].append(block)
            open_blocks.append(block)
            targets.append(block.body)
        elif part:
            targets[-1].append(Output(Constant(part)))
    if len(open_blocks) > 1:
        raise TemplateError(f"{open_blocks[-1].kind!r} is never closed")
    return root.body


def folded_value(tree: object) -> object:
    """The value tree with everything computed that needs no data."""
    if isinstance(tree, Filtered):
        value = folded_value(tree.value)
        return Constant(FILTERS[tree.name](str(value.value))) if isinstance(value, Constant) else Filtered(value, tree.name)
    if isinstance(tree, (Joined, Equal)):
        left, right = folded_value(tree.left), folded_value(tree.right)
        if isinstance(left, Constant) and isinstance(right, Constant):
            return Constant(f"{left.value}{right.value}" if isinstance(tree, Joined) else left.value == right.value)
        return type(tree)(left, right)
    return tree


def folded(nodes: list) -> list:
    """The template tree with constants computed, settled conditions resolved and neighbouring texts merged."""
    result: list = []
    for node in nodes:
        if isinstance(node, Output):
            new = [Output(folded_value(node.value))]
        else:
            value = folded_value(node.value) if node.value is not None else None
            if node.kind == "if" and isinstance(value, Constant):
                new = folded(node.body if value.value else node.otherwise)
            else:
                new = [Block(node.kind, node.variable, value, folded(node.body), folded(node.otherwise))]
        for x in new:
            if result and all(isinstance(y, Output) and isinstance(y.value, Constant) for y in (result[-1], x)):
                result[-1] = Output(Constant(f"{result[-1].value.value}{x.value.value}"))
            else:
                result.append(x)
    return result


class Rendering:
    """Text rendered so far, and the spans of it under generation markers."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.length = 0
        self.spans: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


def _value_closure(tree: object) -> Callable[[dict], object]:
    if isinstance(tree, Constant):
        return lambda data: tree.value
    if isinstance(tree, Filtered):
        inner, change = _value_closure(tree.value), FILTERS[tree.name]
        return lambda data: change(str(inner(data)))
    if isinstance(tree, (Joined, Equal)):
        left, right = _value_closure(tree.left), _value_closure(tree.right)
        if isinstance(tree, Equal):
            return lambda data: left(data) == right(data)
        return lambda data: f"{left(data)}{right(data)}"

    def look_up(data: dict) -> object:
        for name in tree.path:
            if not isinstance(data, dict) or name not in data:
                raise TemplateError(f"no value {'.'.join(tree.path)!r}")
            data = data[name]
        return data

    return look_up


def _closure(nodes: list) -> Callable[[dict, Rendering], None]:
    steps = []
    for node in nodes:
        if isinstance(node, Output):
            steps.append(lambda data, out, value=_value_closure(node.value): out.write(str(value(data))))
            continue
        body, value = _closure(node.body), _value_closure(node.value) if node.value is not None else None
        if node.kind == "for":

            def step(data, out, body=body, value=value, name=node.variable):
                for item in value(data):
                    body({**data, name: item}, out)
        elif node.kind == "if":

            def step(data, out, body=body, value=value, otherwise=_closure(node.otherwise)):
                (body if value(data) else otherwise)(data, out)
        else:

            def step(data, out, body=body):
                start = out.length
                body(data, out)
                out.spans.append((start, out.length))

        steps.append(step)

    def run(data: dict, out: Rendering) -> None:
        for step in steps:
            step(data, out)

    return run


def compiled(template: str) -> Callable[[dict], tuple[str, list[tuple[int, int]]]]:
    """A function from data to the rendered text and its spans under generation markers."""
    run = _closure(folded(parse(template)))

    def render(data: dict) -> tuple[str, list[tuple[int, int]]]:
        out = Rendering()
        run(data, out)
        return "".join(out.parts), out.spans

    return render


def read_back(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a conversation formatted by `CHAT_TEMPLATE`."""
    return [(unhead(role), unguard(text)) for role, text in _TURN.findall(formatted)]


def format_conversations(conversations: DataFrame, template: str = CHAT_TEMPLATE) -> DataFrame:
    """Render every conversation: conv_id, formatted, and loss_spans with the start and end of each learnt part.

    Rows of a conversation are ordered by turn, then role and text; null turns come first,
    null roles and texts count as empty, repeated rows are repeated turns, and rows with a
    null conv_id form one conversation. Other columns are ignored; an empty table gives an
    empty result. A task holds one conversation at a time.
    """
    turns = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    dealt = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    schema = "conv_id long, formatted string, loss_spans array<struct<start: long, end: long>>"
    kinds = pa.schema([("conv_id", pa.int64()), ("formatted", pa.string()), ("loss_spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])

    def rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compiled(template)
        rows = (row for batch in batches for row in batch.to_pylist())
        ready: list[dict] = []
        size = 0
        for conv_id, turns in groupby(rows, lambda row: row["conv_id"]):
            text, spans = render({"turns": list(turns)})
            ready.append({"conv_id": conv_id, "formatted": text, "loss_spans": [{"start": a, "end": b} for a, b in spans]})
            size += len(text)
            if size > 1 << 20:
                yield pa.RecordBatch.from_pylist(ready, kinds)
                ready, size = [], 0
        yield pa.RecordBatch.from_pylist(ready, kinds)

    return dealt.mapInArrow(rendered, schema)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What the formatted texts hold when read back: turns and learnt texts as digests and lengths."""
    sha = lambda text: hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    kinds = pa.schema([(n, pa.string() if k == "string" else pa.int64()) for n, k in (x.split() for x in schema.split(", "))])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                text, turns = row["formatted"], read_back(row["formatted"])
                learnt = "".join(unguard(text[s["start"] : s["end"]]) for s in row["loss_spans"])
                whole = "".join(f"{role}\n{said}\n" for role, said in turns)
                found.append((row["conv_id"], len(turns), sha(whole), len(learnt), sha(learnt), len(text)))
            yield pa.RecordBatch.from_arrays([pa.array(c, k.type) for c, k in zip(zip(*found) if found else [()] * 6, kinds)], schema=kinds)

    return formatted.mapInArrow(digests, schema)
