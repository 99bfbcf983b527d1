"""Convert chat logs into training texts, dropping snapshots that are a prefix of a longer conversation.

Services often log the whole conversation again after every turn. Each turn gets a rolling prefix hash: the cumulative
sum of position-dependent turn hashes. A conversation is a snapshot if its final hash matches a proper prefix of
another, so a single anti-join removes it. Only digests are joined; the texts are shuffled once, for rendering.
Cumulative sums can be carried across partitions, so no conversation has to fit in a single task.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    create_map,
    explode,
    floor,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    replace,
    sequence,
    sha2,
    shiftright,
    size,
    sort_array,
    struct,
    substring,
    transform,
    trim,
    try_element_at,
    unhex,
    when,
    xxhash64,
)

from panelcast.functions.columns import alias_columns, named_struct
from panelcast.llm.frames import broadcast_if_small, as_valid_text
from panelcast.operators.long_series import number_rows, running_sums
from panelcast.workspace import checkpoint

# Maps role names used in public chat datasets to the standard roles.
ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}

_HASH_COLUMNS = [
    "hash_0",
    "hash_1",
    "hash_2",
    "hash_3",
]  # 32 bits each, so that their sums cannot overflow
_TURN_COLUMNS = ["id", "turn", "digest"]
_MAX_TURN = (1 << 63) - 1


@dataclass(frozen=True)
class ChatTemplate:
    """A ChatML template. Each turn is rendered as ``opening``, role, newline, text, ``closing``, newline."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"

    def __post_init__(self):
        if min(len(self.opening), len(self.closing)) < 2:
            raise ValueError("markers need at least two characters")

    def harmless(self, text: Column) -> Column:
        """Escape template markers by inserting a space, so that logged text cannot inject another turn."""
        for marker in (self.opening, self.closing):
            text = replace(text, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
        return text


def format_chats(
    turns: DataFrame,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int | None = None,
) -> DataFrame:
    """Deduplicate and render conversations as id, ``part``, ``n_turns``, ``n_copies``, ``text`` and ``loss_spans``.

    A conversation is dropped if its roles and texts are a prefix of a longer one. Among exact duplicates, the smallest
    id is kept and ``n_copies`` holds their count. ``loss_spans`` cover the assistant's texts and their closing markers,
    as zero-based, end-exclusive code point offsets. By default each conversation is one row, with ``part`` 0. If some
    may be too large for a task, set ``turns_per_row`` to split them into parts; later parts lack the earlier context.

    Turns are ordered by the integer ``turn_col``, nulls last, with ties broken by a content digest. Duplicate rows are
    counted once. Roles are trimmed and lower-cased, and a missing role becomes ``unknown``. Null text is treated as
    empty. Rows with a null conversation id are dropped, and other columns are ignored.
    """
    if turns_per_row is not None and turns_per_row < 1:
        raise ValueError("turns_per_row must be at least 1")
    normalised_df = turns.filter(col(id_col).isNotNull()).select(
        *alias_columns(
            id=col(id_col),
            turn=coalesce(col(turn_col).cast("long"), lit(_MAX_TURN)),
            role=_normalise_role(as_valid_text(role_col)),
            text=as_valid_text(text_col),
        )
    )
    normalised_df = normalised_df.withColumn(
        "digest", substring(unhex(sha2(concat_ws("\n", "role", "text"), 256)), 1, 16)
    )
    hashed_df = checkpoint(
        _add_prefix_hashes(normalised_df.select(*_TURN_COLUMNS).distinct())
    )
    hashed_df = hashed_df.withColumn(
        "part", floor((col("position") - 1) / (turns_per_row or float("inf")))
    )

    part_lookup_df = broadcast_if_small(
        hashed_df.filter("part > 0").select(*_TURN_COLUMNS, "part"),
        64 + octet_length(as_valid_text("id")),
    )
    parts_df = (
        normalised_df.join(part_lookup_df, _TURN_COLUMNS, "left")
        .groupBy("id", coalesce("part", lit(0)).alias("part"))
        .agg(
            sort_array(
                collect_set(struct("turn", F.hex("digest"), "role", "text"))
            ).alias("turns")
        )
    )
    deduplicated_df = _get_maximal_conversations(hashed_df).select(
        "id", "n_copies", explode(sequence(lit(0), "part")).alias("part")
    )
    return parts_df.join(deduplicated_df, ["id", "part"]).select(
        col("id").alias(id_col),
        "part",
        size("turns").alias("n_turns"),
        "n_copies",
        *_render(template),
    )


def _normalise_role(role: Column) -> Column:
    role = lower(trim(regexp_replace(role, r"\s+", " ")))
    aliases = create_map(
        *(
            lit(name)
            for pair in {**ROLE_ALIASES, "": "unknown"}.items()
            for name in pair
        )
    )
    return coalesce(try_element_at(aliases, role), role)


def _add_prefix_hashes(turns_df: DataFrame) -> DataFrame:
    """Add each turn's one-based ``position``, its rolling prefix hash and its conversation's ``length``."""
    numbered_df = number_rows(turns_df, ["id"], ["turn", "digest"], "position")
    turn_hashes = {
        name: shiftright(xxhash64(lit(name), "position", "digest"), 32)
        for name in _HASH_COLUMNS
    }
    return running_sums(
        numbered_df, ["id"], ["position"], turn_hashes, totals={"length": lit(1)}
    )


def _get_maximal_conversations(hashed_df: DataFrame) -> DataFrame:
    """Return one row per distinct conversation that is not a prefix of a longer one, with its last ``part``."""
    conversation_groups = hashed_df.filter("position = length").groupBy(
        *_HASH_COLUMNS, "position", "part"
    )
    proper_prefixes_df = (
        hashed_df.filter("position < length")
        .select(*_HASH_COLUMNS, "position")
        .distinct()
    )
    distinct_df = conversation_groups.agg(
        *alias_columns(id=F.min("id"), n_copies=count("*"))
    )
    return distinct_df.join(
        proper_prefixes_df, [*_HASH_COLUMNS, "position"], "left_anti"
    )


def _render(template: ChatTemplate) -> list[Column]:
    def render_header(turn: Column) -> Column:
        return concat(lit(template.opening), template.harmless(turn["role"]), lit("\n"))

    def render_body(turn: Column) -> Column:
        return concat(template.harmless(turn["text"]), lit(template.closing))

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["length"] + length(render_header(turn))
        end = start + length(render_body(turn))
        spans = when(
            turn["role"] == "assistant",
            array_append(acc["spans"], named_struct(start=start, end=end)),
        )
        return named_struct(length=end + 1, spans=spans.otherwise(acc["spans"]))

    initial_state = named_struct(
        length=0, spans=array().cast("array<struct<start: int, end: int>>")
    )
    return alias_columns(
        text=array_join(
            transform(
                "turns",
                lambda turn: concat(render_header(turn), render_body(turn), lit("\n")),
            ),
            "",
        ),
        loss_spans=aggregate("turns", initial_state, accumulate_spans)["spans"],
    )
