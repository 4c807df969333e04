"""Chat formatting: drop logged snapshots that a longer log continues, then render.

A chat service that logs the whole conversation after every reply writes the
same opening many times. Each conversation gets a rolling hash per turn
prefix; a conversation whose full hash occurs as a proper prefix of another
one is a snapshot of it and goes. What stays is rendered as one text.

Defined results for odd input:
- an exact copy of a turn row counts once; turns without a number come first,
  ties are ordered by role and text;
- of equal conversations, the one with the smallest id stays (`n_copies` says how many there were);
- null roles and texts differ from empty ones when comparing, and render as empty;
- each turn without a conversation id is a conversation of its own with a null id, as nothing tells which turns belong together;
- a template marker inside a turn is broken up, so no text can open or close a turn.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waypoint.llm.text import whole
from waypoint.sources.tables import stored


@dataclass(frozen=True)
class ChatTemplate:
    """Text around each turn: `open` role `role_end` text `close`."""

    open: str = "<|im_start|>"
    role_end: str = "\n"
    close: str = "<|im_end|>"
    between: str = "\n"


def gather(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, lost, turns (array of turn, role, text in order).

    A conversation becomes one training text, so it has to fit in a row. `lost`
    is a digest of a turn without a conversation id, which takes the id's place, else null.
    """
    lost = F.when(F.col("conv_id").isNull(), F.sha2(F.to_json(F.struct("turn", "role", "text")), 256))
    return turns.groupBy("conv_id", lost.alias("lost")).agg(
        F.sort_array(F.collect_set(F.struct("turn", "role", "text"))).alias("turns")
    )


def prefix_hashes(conversations: DataFrame) -> DataFrame:
    """One row per turn prefix: conv_id, lost, n_turns of the whole, length and 128-bit hash (h1, h2) of the prefix.

    The hash of a prefix is the running XOR of its turns' hashes, each salted
    with the turn's position, so adding a turn costs one step.
    """
    turn = F.posexplode("turns").alias("at", "turn")
    rows = conversations.select("conv_id", "lost", F.size("turns").alias("n_turns"), turn)
    content = [c for f in ("role", "text") for c in (F.col(f"turn.{f}").isNull(), whole(F.col(f"turn.{f}")))]
    so_far = Window.partitionBy("conv_id", "lost").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    return rows.select(
        "conv_id",
        "lost",
        "n_turns",
        (F.col("at") + 1).alias("length"),
        *(F.bit_xor(F.xxhash64(F.lit(salt), "at", *content)).over(so_far).alias(f"h{salt}") for salt in (1, 2)),
    )


def maximal(prefixes: DataFrame) -> DataFrame:
    """conv_id, lost and n_copies of each distinct conversation that no longer one starts with."""
    key = ["length", "h1", "h2"]
    complete = prefixes.filter("length = n_turns").groupBy(key).agg(
        F.min("conv_id").alias("conv_id"), F.min("lost").alias("lost"), F.count("*").alias("n_copies")
    ).withColumn("lost", F.when(F.col("conv_id").isNull(), F.col("lost")))
    continued = prefixes.filter("length < n_turns").select(key).distinct()
    return complete.join(continued, key, "left_anti").select("conv_id", "lost", "n_copies")


def _safe(text: Column, template: ChatTemplate) -> Column:
    for marker in (template.open, template.close):
        text = F.replace(text, F.lit(marker), F.lit(f"{marker[:1]} {marker[1:]}"))
    return text


def render(turns: Column, template: ChatTemplate) -> Column:
    """The turns of one conversation as a single text."""
    return F.array_join(
        F.transform(
            turns,
            lambda t: F.concat(
                F.lit(template.open), _safe(whole(t["role"]), template), F.lit(template.role_end),
                _safe(whole(t["text"]), template), F.lit(template.close),
            ),
        ),
        template.between,
    )


def format_chats(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """conv_id, n_turns, n_copies, text of every maximal conversation in `turns` (conv_id, turn, role, text)."""
    conversations = gather(turns.select("conv_id", "turn", "role", "text"))
    kept = maximal(stored(prefix_hashes(conversations), "chat-prefixes")).withColumnsRenamed({"conv_id": "kept_id", "lost": "kept_lost"})
    same = F.col("conv_id").eqNullSafe(F.col("kept_id")) & F.col("lost").eqNullSafe(F.col("kept_lost"))
    return conversations.join(kept, same).select(
        "conv_id", F.size("turns").alias("n_turns"), "n_copies", render(F.col("turns"), template).alias("text")
    )
