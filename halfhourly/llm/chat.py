"""Rendering each conversation once per participant, with that participant as the assistant.

A dialogue among n speakers so yields n training examples. Everything here is a built-in expression.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfhourly.llm.frames import column_named, with_row_number_by_order, stored

_SYSTEM_ROLE = "system"
_UNKNOWN = "unknown"
_TURN_KEY = ["conversation", "place"]
_PART_KEY = ["conversation", "part"]


@dataclass(frozen=True)
class ChatTemplate:
    """The text around a turn, ChatML by default. ``naming`` stands before a user's name."""

    opening: str = "<|im_start|>"
    naming: str = " name="
    after_header: str = "\n"
    closing: str = "<|im_end|>"
    separator: str = "\n"

    def escaped(self, text: Column) -> Column:
        """A backslash after the first character of each mark keeps a text from forging turns."""
        marks = [mark for mark in (self.opening, self.closing) if len(mark.strip()) > 1]
        pattern = "|".join(rf"\Q{mark[0]}\E(?=\Q{mark[1:]}\E)" for mark in marks)
        return F.regexp_replace(text, pattern, r"$0\\") if marks else text


def rotate_perspectives(
    turns: DataFrame,
    speaker: str = "role",
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = 1024,
) -> DataFrame:
    """The whole of every conversation of ``turns``, as each of its participants saw it.

    ``turns`` has ``conv_id``, ``turn``, ``role``, ``text`` and the column that names the
    ``speaker``. Turns whose role is ``system`` stay system turns, and make nobody a participant.

    - ``perspective`` is the participant whose turns are the assistant's.
    - ``messages`` lists each turn's new ``role``, the ``name`` of a user, and its ``content``.
    - ``text`` is the rendered dialogue, with the template's marks escaped in names and contents.
    - ``loss_spans`` is the mask: the characters of ``text``, from ``start`` (counted from 0) up to
      ``end``, of the assistant's contents and their closing marks.

    A rendering of over ``turns_per_row`` turns takes several rows, numbered by ``part``. Every
    participant has them all, and each ``text`` goes on where the last ended, at its ``offset`` in
    the whole. So nothing is cut, and yet no conversation has to fit in one row.

    A null text is empty, a long one stays whole, and a null speaker is ``unknown``. Turns without a
    ``conv_id`` form one conversation. A null turn number comes first, and a hash of the content
    orders equal numbers. Repeated rows count once. An empty table gives no rows. Other columns are
    ignored.
    """
    is_system = F.col("role").eqNullSafe(_SYSTEM_ROLE)
    who = F.when(
        ~is_system, F.coalesce(column_named(speaker).cast("string"), F.lit(_UNKNOWN))
    )
    content = F.coalesce("text", F.lit(""))
    # As structs, the keys match in a join even where their fields are null.
    said = turns.select(
        F.struct("conv_id").alias("conversation"),
        F.struct("turn", F.xxhash64(who, content).alias("tie")).alias("place"),
        who.alias("speaker"),
        content.alias("content"),
    )
    outline = _build_turn_metadata(said, template, turns_per_row)
    later = outline.where("part > 0").select(*_TURN_KEY, "part")
    in_parts = said.join(stored(later, "later-turns"), _TURN_KEY, "left").fillna(
        {"part": 0}
    )
    in_order = F.sort_array(
        F.collect_set(F.struct("place", "speaker", "content"))
    ).alias("turns")
    parts = in_parts.groupBy(*_PART_KEY).agg(in_order)

    def from_the_start(name: Column) -> Column:
        return F.struct(
            name.alias("perspective"), F.lit(0).cast("long").alias("offset")
        )

    own_views = F.transform(
        F.array_distinct(F.array_compact("turns.speaker")), from_the_start
    )
    return (
        parts.join(_compute_part_offsets(outline, template), _PART_KEY, "left")
        .select(*_PART_KEY, "turns", F.inline(F.coalesce("views", own_views)))
        .withColumn("messages", F.transform("turns", _to_perspective_message))
        .select(
            "conversation.conv_id",
            "part",
            "perspective",
            "offset",
            "messages",
            _render_messages(template).alias("text"),
            _loss_spans(template).alias("loss_spans"),
        )
    )


def _build_turn_metadata(
    said: DataFrame, template: ChatTemplate, turns_per_row: int
) -> DataFrame:
    """Each turn without its text: its ``speaker``, its ``part`` and its content's ``length``."""
    length = F.length(template.escaped(F.col("content"))).alias("length")
    turns = said.select(*_TURN_KEY, "speaker", length).distinct()
    numbered = with_row_number_by_order(turns, "conversation", ["place"], "number")
    part = F.expr(f"CAST(number div {turns_per_row:d} AS int)")
    return stored(numbered.withColumn("part", part).drop("number"), "outline")


def _compute_part_offsets(outline: DataFrame, template: ChatTemplate) -> DataFrame:
    """For each part of a conversation of several, all participants with their ``offset`` there."""

    def header_length(perspective: Column) -> Column:
        return F.length(
            _render_header(_labels(F.col("speaker"), perspective), template)
        )

    as_other = header_length(F.concat("speaker", F.lit("?")))
    own_header = header_length(F.col("speaker"))
    whole = as_other + F.col("length") + len(template.closing + template.separator)
    long = outline.where("part = 1").select("conversation").distinct()
    shares = (
        outline.groupBy(*_PART_KEY, F.col("speaker").alias("perspective"))
        .agg(F.sum(whole).alias("length"), F.sum(own_header - as_other).alias("change"))
        .join(long, "conversation", "semi")
    )
    shares = stored(shares, "speaker-shares")
    participants = shares.select("conversation", "perspective").dropna().distinct()
    sized = shares.groupBy(*_PART_KEY).agg(F.sum("length").alias("length"))
    seen = sized.join(participants, "conversation")
    seen = seen.join(shares.drop("length"), [*_PART_KEY, "perspective"], "left")
    length = F.col("length") + F.zeroifnull("change")
    so_far = F.sum(length).over(
        Window.partitionBy("conversation", "perspective").orderBy("part")
    )
    placed = seen.withColumn("offset", so_far - length).groupBy(*_PART_KEY)
    return placed.agg(F.collect_list(F.struct("perspective", "offset")).alias("views"))


def _labels(speaker: Column, perspective: Column) -> Column:
    is_other = speaker != perspective
    role = F.when(is_other, "user").when(~is_other, "assistant").otherwise(_SYSTEM_ROLE)
    return F.struct(role.alias("role"), F.when(is_other, speaker).alias("name"))


def _to_perspective_message(turn: Column) -> Column:
    return _labels(turn["speaker"], F.col("perspective")).withField(
        "content", turn["content"]
    )


def _render_header(message: Column, template: ChatTemplate) -> Column:
    """A name stays on one line, so that it can't pass for content."""
    name = template.escaped(F.regexp_replace(message["name"], r"\s+", "_"))
    naming = F.concat(F.lit(template.naming), name)
    parts = [
        F.lit(template.opening),
        message["role"],
        naming,
        F.lit(template.after_header),
    ]
    return F.concat_ws("", *parts)


def _render_messages(template: ChatTemplate) -> Column:
    ending = F.lit(template.closing + template.separator)

    def whole(message: Column) -> Column:
        return F.concat(
            _render_header(message, template),
            template.escaped(message["content"]),
            ending,
        )

    return F.array_join(F.transform("messages", whole), "")


def _loss_spans(template: ChatTemplate) -> Column:
    def advance(so_far: Column, message: Column) -> Column:
        start = so_far["length"] + F.length(_render_header(message, template))
        end = (
            start
            + F.length(template.escaped(message["content"]))
            + len(template.closing)
        )
        extended = F.array_append(
            so_far["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(message["role"] == "assistant", extended).otherwise(
            so_far["spans"]
        )
        return F.struct(
            (end + len(template.separator)).alias("length"), spans.alias("spans")
        )

    no_spans = F.array().cast("array<struct<start: int, end: int>>")
    nothing = F.struct(F.lit(0).alias("length"), no_spans.alias("spans"))
    return F.aggregate("messages", nothing, advance)["spans"]
