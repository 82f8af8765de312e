"""Chat formatting: turn conversations into training text with a loss mask, and read it back.

A declarative template says how each role opens a turn and whether its text counts for the
loss. A finite-state machine over the roles tells whether turns come in a valid order. Texts may
contain the template's own control strings; these are escaped, so the formatted text always reads
back to exactly the turns it was made from.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written. ``names`` maps roles to their display names."""

    open_mark: str = "### "
    after_name: str = ": "
    close_mark: str = "</turn>\n"
    names: dict[str, str] = field(default_factory=lambda: {
        "system": "System", "user": "User", "assistant": "Assistant"})
    loss_roles: tuple[str, ...] = ("assistant",)
    #: state -> role -> next state; a role without an entry makes the order invalid.
    moves: dict[str, dict[str, str]] = field(default_factory=lambda: {
        "start": {"system": "briefed", "user": "asked"},
        "briefed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"}})
    final_states: tuple[str, ...] = ("asked", "answered")


TEMPLATE = ChatTemplate()

#: Opens the name of a role that the template does not list.
OTHER_ROLE = "\\r"


def escape(text: Column) -> Column:
    """Rewrite backslashes and the starts of control strings, so that none is left in the text."""
    out = F.replace(text, F.lit("\\"), F.lit("\\b"))
    out = F.regexp_replace(out, "#(?=##)", r"\\h")
    return F.regexp_replace(out, "<(?=/turn>)", r"\\l")


def unescape(text: Column) -> Column:
    """The exact inverse of ``escape``: every backslash it leaves is followed by b, h or l."""
    out = F.replace(F.replace(text, F.lit("\\h"), F.lit("#")), F.lit("\\l"), F.lit("<"))
    return F.replace(out, F.lit("\\b"), F.lit("\\"))


def _mapping(entries: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for pair in entries.items() for x in pair])


def _written_name(role: Column, template: ChatTemplate) -> Column:
    other = F.concat(F.lit(OTHER_ROLE), F.replace(escape(role), F.lit(":"), F.lit("\\c")))
    return F.coalesce(F.try_element_at(_mapping(template.names), role), other)


def _read_name(name: Column, template: ChatTemplate) -> Column:
    known = _mapping({shown: role for role, shown in template.names.items()})
    other = unescape(F.replace(F.substring(name, len(OTHER_ROLE) + 1, 1 << 30), F.lit("\\c"), F.lit(":")))
    return F.when(F.startswith(name, F.lit(OTHER_ROLE)), other).otherwise(F.try_element_at(known, name))


def valid_order(roles: Column, template: ChatTemplate = TEMPLATE) -> Column:
    """Run the template's state machine over an array of roles."""
    moves = _mapping({f"{state} {role}": to for state, by_role in template.moves.items()
                      for role, to in by_role.items()})
    return F.aggregate(
        roles, F.lit("start"),
        lambda state, role: F.coalesce(F.try_element_at(moves, F.concat_ws(" ", state, role)), F.lit("invalid")),
        lambda state: state.isin(*template.final_states))


def format_conversations(turns: DataFrame, template: ChatTemplate = TEMPLATE) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted``, ``segments`` and ``valid_order``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns are
    ordered by number (null first), ties by role and text, and repeated rows are turns of their own.
    Null texts and roles count as empty. ``segments`` holds the formatted text in pieces with a
    flag ``loss``: true for the texts of loss roles, false for marks and other texts. Conversations
    in an invalid order are formatted all the same and flagged. A conversation is one training
    text, so its turns do meet in one row.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def pieces(t: Column) -> Column:
        opening = F.concat(F.lit(template.open_mark), _written_name(t["role"], template), F.lit(template.after_name))
        return F.array(segment(opening, F.lit(False)),
                       segment(escape(t["text"]), t["role"].isin(*template.loss_roles)),
                       segment(F.lit(template.close_mark), F.lit(False)))

    return (
        whole.withColumn("segments", F.flatten(F.transform("turns", pieces)))
        .select("conv_id", F.array_join(F.col("segments.text"), "").alias("formatted"), "segments",
                valid_order(F.col("turns.role"), template).alias("valid_order"))
    )


def read_turns(formatted: Column, template: ChatTemplate = TEMPLATE) -> Column:
    """Parse formatted text back into an array of (role, text)."""
    def turn(part: Column) -> Column:
        name_end = F.locate(template.after_name, part)
        start = len(template.open_mark) + 1
        return F.struct(
            _read_name(F.substring(part, F.lit(start), name_end - start), template).alias("role"),
            unescape(F.substring(part, name_end + len(template.after_name), F.length(part))).alias("text"))

    parts = F.split(formatted, template.close_mark)
    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def conversation_digests(formatted: DataFrame, template: ChatTemplate = TEMPLATE) -> DataFrame:
    """Digests of what a reader of the formatted text and of its loss mask gets back.

    Takes the result of ``format_conversations``; returns ``conv_id``, ``n_turns``, ``turns_sha256``
    (role, line feed, text, line feed per turn), ``loss_chars`` and ``loss_sha256`` (of the unescaped
    text under the mask), ``formatted_chars`` and ``valid_order``.
    """
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    masked = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    return (
        formatted.withColumn("turns", read_turns(F.col("formatted"), template))
        .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
                F.array_join(masked, "").alias("under_loss"),
                F.length("formatted").cast("long").alias("formatted_chars"), "valid_order")
        .select("conv_id", "n_turns", "turns_sha256", F.length("under_loss").cast("long").alias("loss_chars"),
                F.sha2(F.col("under_loss").cast("binary"), 256).alias("loss_sha256"), "formatted_chars",
                "valid_order")
    )
