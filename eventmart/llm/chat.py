"""Chat formatting into prefix trees.

Conversations that begin with the same turns share them: every distinct run of first turns is one
node of a tree, and its formatted text is emitted once. Trees are laid out depth-first. A node knows
its offset in the layout, the position of its first character within any conversation through it, and
the stretches of the layout that its characters may attend to: those of its ancestors and its own.

A turn is written as ``<s>role``, a line feed, its text and ``</s>``. A backslash before a character
takes away its special meaning, and control strings within texts get one, so that a text can never
open or close a turn and every formatted turn reads back exactly.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.llm.text import map_slices
from eventmart.operators.carry import with_running_total
from eventmart.operators.keys import with_dense_key
from eventmart.session import materialize

OPEN, CLOSE = "<s>", "</s>"
# Backslashes, and the first character of anything that common templates treat as control.
_SPECIAL = re.compile(r"\\|<(?=/?s>)|\[(?=/?INST\])|<(?=</?SYS>>|\|)")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_TURN = re.compile(r"<s>((?:[^\\\n]|\\.)*)\n((?:[^\\<]|\\.|<(?!/s>))*)</s>", re.DOTALL)


def escape(text: str) -> str:
    """The text with a backslash after the first character of control strings, and doubled backslashes."""
    return _SPECIAL.sub(lambda found: "\\\\" if found[0] == "\\" else "\\" + found[0], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def format_turn(role: str, text: str) -> str:
    return f"{OPEN}{escape(role)}".replace("\n", "\\\n") + f"\n{escape(text)}{CLOSE}"


def read_turns(formatted: str) -> list[tuple[str, str, int, int]]:
    """Role, text, and where the escaped text starts and stops, for each turn of a formatted string."""
    return [
        (unescape(found[1]), unescape(found[2]), found.start(2), found.end(2)) for found in _TURN.finditer(formatted)
    ]


_CONVERSATIONS = """conv_id long, path binary, turns array<struct<
    digest: binary, role: string, formatted: string, n_chars: long, position: long, loss_start: long, loss_stop: long>>"""
_DIGEST_BYTES = 16


def _format_conversations(turns: DataFrame) -> DataFrame:
    """One row for each conversation: its formatted turns, and the digests of what was said up to each."""
    text = {name: F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")}
    conversations = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", text["role"], text["text"]))).alias("turns")
    )

    def work(part: pa.RecordBatch) -> dict:
        out = {"conv_id": part.column("conv_id"), "path": [], "turns": []}
        for said in part.column("turns").to_pylist():
            digest, position, rows = b"", 0, []
            for turn in said:
                formatted = format_turn(turn["role"], turn["text"])
                digest = xxhash.xxh3_128_digest(digest + formatted.encode())
                _, _, start, stop = read_turns(formatted)[0]
                if turn["role"] != "assistant":
                    start = stop = 0
                rows.append({
                    "digest": digest, "role": turn["role"], "formatted": formatted, "n_chars": len(formatted),
                    "position": position, "loss_start": start, "loss_stop": stop,
                })
                position += len(formatted)
            out["path"].append(b"".join(row["digest"] for row in rows))
            out["turns"].append(rows)
        return out

    return map_slices(conversations, work, _CONVERSATIONS)


def _own_turns(ranked: DataFrame) -> DataFrame:
    """``rank``, ``shared`` (first turns that an earlier conversation has, too) and ``own_chars`` of the others."""
    previous = ranked.select((F.col("rank") + 1).alias("rank"), F.col("path").alias("previous"))

    def work(part: pa.RecordBatch) -> dict:
        out = {"rank": part.column("rank"), "shared": [], "own_chars": []}
        for path, before, sizes in zip(*(part.column(name) for name in ("path", "previous", "sizes"))):
            one, other = (np.frombuffer(p.as_py() or b"", np.uint8) for p in (path, before))
            common = min(len(one), len(other))
            different = np.flatnonzero(one[:common] != other[:common])
            shared = int(different[0] if len(different) else common) // _DIGEST_BYTES
            out["shared"].append(shared)
            out["own_chars"].append(sum(sizes.as_py()[shared:]))
        return out

    pairs = ranked.join(previous, "rank", "left").select("rank", "path", "previous", F.col("turns.n_chars").alias("sizes"))
    return map_slices(pairs, work, "rank long, shared int, own_chars long")


def pack_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The tree nodes in their layout, and the stretches of it that make up each conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are ordered by ``turn`` (those
    without a number first), then by role and text; repeated rows are repeated turns. A null role or
    text is empty, and rows without ``conv_id`` form one conversation. Lengths and offsets count characters.

    The first frame has ``start`` (offset in the depth-first layout), ``depth``, ``role``, ``formatted``,
    ``n_chars``, ``position`` (position id of the first character), ``loss_start`` and ``loss_stop`` (the
    stretch of ``formatted`` that is trained on: an assistant's text), ``attends`` (the stretches of the
    layout that the node sees, its own last), and ``stretch`` and ``place``: where the unbranched run of
    turns that it belongs to starts, and its place there. The second has ``conv_id`` and ``attends``. A
    stretch has ``start``, ``stop`` and ``turns``, their number.
    """
    # In order of their paths, conversations that share first turns follow one another, so that each
    # brings into the layout what the one before it lacks, and the layout is depth-first.
    ranked = with_dense_key(_format_conversations(turns), ["path"], "rank")
    own = materialize(_own_turns(ranked).withColumn("tree", F.lit(0)), "own-turns")
    placed = with_running_total(own, "tree", "rank", ["own_chars"]).select(
        "rank", "shared", "own_chars", (F.col("total_own_chars") - F.col("own_chars")).alias("stretch")
    )
    # The first own position is looked up here, as rows of single turns must not carry all turns along.
    placed = materialize(ranked.drop("path").join(placed, "rank").withColumn(
        "first", F.get("turns.position", F.col("shared"))
    ), "placed-conversations")
    nodes = placed.select("rank", "shared", "stretch", "first", F.posexplode("turns").alias("depth", "turn")).filter(
        F.col("depth") >= F.col("shared")
    ).select(
        "rank", "stretch", (F.col("depth") - F.col("shared")).alias("place"), "depth", "turn.*",
        (F.col("stretch") + F.col("turn.position") - F.col("first")).alias("start"),
    )
    nodes = materialize(nodes, "tree-nodes")

    # Turns that come from one earlier conversation lie side by side: one stretch, however many they are.
    stop = (F.col("start") + F.col("n_chars")).alias("stop")
    inherited = placed.select("rank", F.explode(F.slice("turns.digest", F.lit(1), F.col("shared"))).alias("digest"))
    stretches = inherited.join(nodes.select("digest", "stretch", stop), "digest").groupBy("rank", "stretch").agg(
        F.max("stop").alias("stop"), F.count("*").alias("turns")
    )
    stretches = materialize(stretches.groupBy("rank").agg(
        F.sort_array(F.collect_list(F.struct(F.col("stretch").alias("start"), "stop", "turns"))).alias("before")
    ), "shared-stretches")

    def seen(rows: DataFrame, stop: Column, count: Column) -> DataFrame:
        last = F.array(F.struct(F.col("stretch").alias("start"), stop.alias("stop"), count.cast("long").alias("turns")))
        whole = F.when(F.col("before").isNull(), last).when(count > 0, F.concat("before", last)).otherwise(F.col("before"))
        return rows.join(stretches, "rank", "left").withColumn("attends", whole)

    return (
        seen(nodes, stop, F.col("place") + 1).drop("rank", "digest", "before"),
        seen(placed, F.col("stretch") + F.col("own_chars"), F.size("turns") - F.col("shared")).select("conv_id", "attends"),
    )


def read_conversations(nodes: DataFrame, conversations: DataFrame) -> DataFrame:
    """Turns and trained texts of every conversation, read from the packed layout alone.

    ``conv_id``, ``turns`` (role and text), ``trained`` (the texts under the loss mask) and
    ``formatted_chars``. Each conversation is put together from its stretches.
    """
    stretches = conversations.select("conv_id", F.explode("attends").alias("seen"))
    places = stretches.select(
        "conv_id", F.col("seen.start").alias("stretch"), F.explode(F.sequence(F.lit(0), F.col("seen.turns").cast("int") - 1)).alias("place")
    )
    parts = places.join(
        nodes.select("stretch", "place", "start", "formatted", "loss_start", "loss_stop"), ["stretch", "place"]
    ).groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "formatted", "loss_start", "loss_stop"))).alias("parts")
    )

    def work(part: pa.RecordBatch) -> dict:
        out = {"conv_id": part.column("conv_id"), "turns": [], "trained": [], "formatted_chars": []}
        for found in part.column("parts").to_pylist():
            formatted = "".join(p["formatted"] for p in found)
            out["turns"].append([{"role": role, "text": text} for role, text, _, _ in read_turns(formatted)])
            out["trained"].append([
                unescape(p["formatted"][p["loss_start"]:p["loss_stop"]]) for p in found if p["loss_stop"]
            ])
            out["formatted_chars"].append(len(formatted))
        return out

    return map_slices(
        parts, work, "conv_id long, turns array<struct<role:string,text:string>>, trained array<string>, formatted_chars long"
    )
