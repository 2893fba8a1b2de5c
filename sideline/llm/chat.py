"""Chat formatting by prefix-target expansion, using only built-in Spark functions.

Each assistant turn becomes a separate training example. Its text is the conversation up to
and including that turn, and its loss span covers only that reply.
"""

from __future__ import annotations

import re
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    r"""Formats a turn as ``start``, role, ``separator``, text, ``end`` and a newline.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first
    character of each marker (``<\/turn>``). This prevents turn injection and is reversible.
    """

    start: str = "<turn>"
    separator: str = "<says>"
    end: str = "</turn>"

    def __post_init__(self) -> None:
        markers = astuple(self)
        first_chars = {marker[:1] for marker in markers}
        for marker in markers:
            ambiguous = sum(other.startswith(marker) for other in markers) > 1
            if (
                len(marker) < 2
                or ambiguous
                or first_chars & set(marker[1:])
                or {*"\\\n"} & {*marker}
            ):
                raise ValueError(
                    f"The marker {marker!r} cannot be told from the others: it needs two "
                    "characters, no backslash or line break, and no marker may begin inside it."
                )

    def escape(self, text: Column) -> Column:
        """Escape backslashes and template markers in ``text``."""
        escaped = F.replace(text, F.lit("\\"), F.lit("\\\\"))
        for marker in astuple(self):
            escaped = F.replace(
                escaped, F.lit(marker), F.lit(f"{marker[0]}\\{marker[1:]}")
            )
        return escaped

    def unescape(self, text: Column) -> Column:
        """Reverse the escaping applied by ``escape``."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of ``(role, text)`` structs."""

        def parse_turn(block: Column) -> Column:
            header = F.substring_index(block, self.separator, 1)
            return F.struct(
                self.unescape(F.substr(header, F.lit(len(self.start) + 1))).alias(
                    "role"
                ),
                self.unescape(F.substring_index(block, self.separator, -1)).alias(
                    "text"
                ),
            )

        blocks = F.array_remove(F.split(formatted, re.escape(self.end) + r"\n"), "")
        return F.transform(blocks, parse_turn)


DEFAULT_TEMPLATE = ChatTemplate()


def expand_conversations(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    trained_role: str = "assistant",
    keep_unanswered: bool = False,
) -> DataFrame:
    """Build one example per reply in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``n_turns`` (the number of turns in the example), ``text``, ``loss_start``
    and ``loss_chars`` (the reply's zero-based span in code points) and ``is_last`` (whether the
    example contains the full conversation). With ``keep_unanswered``, a conversation that does not
    end in a reply gets an extra example with an empty loss span, so that no turn is dropped.

    Null roles and texts are treated as empty strings. Turns are ordered by ``turn`` with nulls
    last, then by role and text; duplicate rows are kept. Rows with a null ``conv_id`` form one
    conversation, and other columns are ignored. Texts are shuffled once, before expansion. The
    last example contains the full conversation as one string, so it must fit in a Spark value
    (2 GB).
    """
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    suffix = f"{template.end}\n"
    normalized = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    body = template.escape(F.col("text"))
    header = [
        F.lit(template.start),
        template.escape(F.col("role")),
        F.lit(template.separator),
    ]
    blocks = normalized.repartition("conv_id").withColumns(
        {"block": F.concat(*header, body, F.lit(suffix)), "body_chars": F.length(body)}
    )

    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_offsets = blocks.withColumns(
        {
            "n_turns": F.row_number().over(turn_window).cast("bigint"),
            "stop": F.sum(F.length("block")).over(cumulative_window),
            "is_last": F.lead("body_chars").over(turn_window).isNull(),
        }
    )

    is_reply = F.col("role") == trained_role
    loss_chars = F.when(is_reply, F.col("body_chars")).otherwise(0).cast("bigint")
    boundary = F.struct("n_turns", "stop", loss_chars.alias("loss_chars"), "is_last")
    ordered_blocks = F.sort_array(F.collect_list(F.struct("n_turns", "block")))["block"]
    conversations = with_offsets.groupBy("conv_id").agg(
        F.concat_ws("", ordered_blocks).alias("whole"),
        F.collect_list(
            F.when(is_reply | (F.col("is_last") & keep_unanswered), boundary)
        ).alias("cuts"),
    )
    return conversations.select("conv_id", "whole", F.inline("cuts")).select(
        "conv_id",
        "n_turns",
        F.left("whole", F.col("stop").cast("int")).alias("text"),
        (F.col("stop") - len(suffix) - F.col("loss_chars")).alias("loss_start"),
        "loss_chars",
        "is_last",
    )


def audit_examples(
    examples: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Compute per-conversation checksums from the examples, to reconcile with the source turns.

    ``turns_sha256`` covers the role and text of each turn, each followed by a newline, as parsed
    from the last example. ``loss_sha256`` and ``loss_chars`` cover the unescaped text of all loss
    spans, in order. ``formatted_chars`` is the total length of all examples.
    """
    loss_span = F.expr("substr(text, int(loss_start) + 1, int(loss_chars))")
    parsed = examples.select(
        "conv_id",
        F.struct("n_turns", template.unescape(loss_span).alias("text")).alias("reply"),
        F.when(F.col("is_last"), template.parse(F.col("text"))).alias("turns"),
        F.length("text").alias("n_chars"),
    )
    conversations = parsed.groupBy("conv_id").agg(
        F.flatten(F.collect_list("turns")).alias("turns"),
        F.concat_ws("", F.sort_array(F.collect_list("reply"))["text"]).alias("trained"),
        F.sum("n_chars").alias("formatted_chars"),
        F.count("*").alias("n_examples"),
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    return conversations.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.concat_ws("", lines), 256).alias("turns_sha256"),
        F.length("trained").cast("bigint").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )
