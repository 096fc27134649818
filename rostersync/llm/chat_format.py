"""Conversations as training text: turns between marks, with the parts to learn from told apart.

A :class:`Template` declares the marks, which role may follow which, and whose words are learned. Roles drive a
finite-state machine over each conversation, which finds the first turn that is out of order. Marks that occur in
what people wrote are escaped, so the text can always be read back.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START = ""


@dataclass(frozen=True)
class Template:
    """How turns are written and in which order they may stand.

    ``marks`` has the opening and closing mark of each known role. Any other role is written out between
    ``other[0]`` and ``other[1]``, its text follows up to ``other[2]``. ``follows`` names the roles that may come
    after a role; those after ``START`` may begin. A mark's first character occurs once in it, and no mark begins
    another.
    """

    marks: dict[str, tuple[str, str]] = field(default_factory=lambda: {
        "system": ("[SYS]", "[/SYS]"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")})
    other: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/SAYS]")
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    learned: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        marks = self.controls
        firsts = {m[:1] for m in marks}
        if len(set(marks)) < len(marks) or any(
                not m or "\\" in m or any(c in firsts for c in m[1:]) or any(m != n and n.startswith(m) for n in marks)
                for m in marks):
            raise ValueError("marks must differ, begin with characters that occur in no other place, and not begin each other")

    @property
    def controls(self) -> list[str]:
        return [m for pair in self.marks.values() for m in pair] + list(self.other)


def _any_of(marks) -> str:
    return "|".join(re.escape(m) for m in marks)


def _inside(template: Template, found: str) -> str:
    """Pattern for ``found`` between a mark's first character and, after any backslashes, its rest."""
    firsts = "".join(sorted({re.escape(m[0]) for m in template.controls}))
    return f"(?<=[{firsts}]){found}(?=\\\\*(?:{_any_of(m[1:] for m in template.controls)}))"


def escape(text: Column, template: Template) -> Column:
    """The text with one more backslash inside everything that is a mark, or a mark with backslashes inside."""
    return F.regexp_replace(text, _inside(template, ""), r"\\")


def unescape(text: Column, template: Template) -> Column:
    """What :func:`escape` was given."""
    return F.regexp_replace(text, _inside(template, r"\\"), "")


def first_breach(roles: Column, template: Template) -> Column:
    """Position of the first role that may not follow the one before it (from 0); NULL if there is none."""
    allowed = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, then in template.follows.items() for b in then])
    start = F.struct(F.lit(START).alias("state"), F.lit(0).alias("seen"), F.lit(None).cast("int").alias("breach"))

    def step(m: Column, role: Column) -> Column:
        wrong = ~F.array_contains(allowed, F.struct(m.state.alias("a"), role.alias("b")))
        return F.struct(role.alias("state"), (m.seen + 1).alias("seen"),
                        F.coalesce(m.breach, F.when(wrong, m.seen)).alias("breach"))

    return F.aggregate(roles, start, step, lambda m: m.breach)


def _segments(turn: Column, template: Template) -> Column:
    """Opening mark, text and closing mark of a turn; only a learned role's text has the loss flag."""
    role, text = turn.role, escape(turn.text, template)
    before = F.concat(F.lit(template.other[0]), escape(role, template), F.lit(template.other[1]))
    after = F.lit(template.other[2])
    for name, (opening, closing) in template.marks.items():
        before = F.when(role == name, F.lit(opening)).otherwise(before)
        after = F.when(role == name, F.lit(closing)).otherwise(after)
    parts = [(before, F.lit(False)), (text, role.isin(list(template.learned))), (after, F.lit(False))]
    return F.array(*[F.struct(t.alias("text"), loss.alias("loss")) for t, loss in parts])


def format_conversations(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per conversation: ``conv_id, segments, breach``.

    ``turns`` has ``conv_id, turn, role, text``; other columns don't matter. ``segments`` are pieces of text with a
    ``loss`` flag that joined in order give the training text. ``breach`` is the position of the first turn that is
    out of order by the template, else NULL; such conversations are formatted all the same.

    Rows of equal ``turn`` stand by role, then text, those without a number first. Repeated rows are turns of their
    own. NULL texts and roles are empty. Rows without ``conv_id`` are one conversation. An empty table gives no rows.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(said)).alias("turns"))
    return whole.select("conv_id", F.flatten(F.transform("turns", lambda t: _segments(t, template))).alias("segments"),
                        first_breach(F.transform("turns", lambda t: t.role), template).alias("breach"))


def joined(segments: Column) -> Column:
    """The training text."""
    return F.array_join(F.transform(segments, lambda s: s.text), "")


def learned_text(segments: Column, template: Template = Template()) -> Column:
    """All text with the loss flag, as it was written."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s.loss), lambda s: unescape(s.text, template)), "")


def read_turns(formatted: Column, template: Template = Template()) -> Column:
    """Role and text of each turn, read from the training text alone."""
    named, says, end = template.other
    openings = _any_of([named, *(opening for opening, _ in template.marks.values())])
    closings = _any_of([end, *(closing for _, closing in template.marks.values())])
    whole = F.regexp_extract_all(formatted, F.lit(f"(?s)(?:{openings}).*?(?:{closings})"), F.lit(0))

    def between(turn: Column, opening: str, closing: str) -> Column:
        return unescape(turn.substr(F.lit(len(opening) + 1), F.length(turn) - len(opening) - len(closing)), template)

    def read(turn: Column) -> Column:
        role = between(F.substring_index(turn, says, 1), named, "")
        text = unescape(F.substring_index(F.substring_index(turn, says, -1), end, 1), template)
        for name, (opening, closing) in template.marks.items():
            known = turn.startswith(opening)
            role = F.when(known, F.lit(name)).otherwise(role)
            text = F.when(known, between(turn, opening, closing)).otherwise(text)
        return F.struct(role.alias("role"), text.alias("text"))

    return F.transform(whole, read)
