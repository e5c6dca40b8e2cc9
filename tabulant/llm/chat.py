"""Conversations as one stream of tokens, with shared beginnings written once.

Conversations that begin with the same turns share these in a prefix tree. The
tree is written depth-first, each turn once. Every turn carries the position
that it has in its own conversations, and the stretches of the stream that
hold the turns before it: a model that attends to these and to the turn itself
sees just the conversation. Tokens are characters here.

Turns are marked by control strings. Where a text holds such a string, a
backslash after its first character breaks it; one more backslash is added to
those that are already there, so that reading back restores every text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulant.llm.steps import stored

#: What follows the first character of a string that tokenizers treat as control.
_CONTROL = r"(?=\||/?s>|/?INST\]|</?SYS>>)"
_ESCAPE = re.compile(r"([<\[])(\\*)" + _CONTROL)
_UNESCAPE = re.compile(r"([<\[])\\(\\*)" + _CONTROL)
_TURN = re.compile(r"<\|turn ((?:[^|\\]|\\.)*)\|>(.*?)<\|end\|>", re.DOTALL)
END = "<|end|>"


def escaped(text: str) -> str:
    return _ESCAPE.sub(r"\1\\\2", text)


def unescaped(text: str) -> str:
    return _UNESCAPE.sub(r"\1\2", text)


def turn_head(role: str) -> str:
    """The control string before a turn's text; any role can be read back."""
    return "<|turn " + role.replace("\\", "\\\\").replace("|", "\\p") + "|>"


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of formatted turns."""
    role = {"\\\\": "\\", "\\p": "|"}
    return [(re.sub(r"\\[\\p]", lambda m: role[m[0]], r), unescaped(t)) for r, t in _TURN.findall(formatted)]


def _paths(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Formatted turns of each conversation, each named by all turns up to it."""
    for frame in frames:
        nodes, texts, heads = [], [], []
        for turns in frame["turns"]:
            name, own, text, head = b"", [], [], []
            for turn in turns:
                start = turn_head(turn["role"] or "")
                text.append(start + escaped(turn["text"] or "") + END)
                head.append(len(start) if turn["role"] == "assistant" else -1)
                name = hashlib.blake2b(name + text[-1].encode(errors="surrogatepass"), digest_size=16).digest()
                own.append(name)
            nodes.append(own)
            texts.append(text)
            heads.append(head)
        yield pd.DataFrame({"conv": frame["conv"], "nodes": nodes, "texts": texts, "heads": heads})


def format_conversations(
    conversations: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """The stream of turns, and the turns of each conversation.

    The first table has a row for each distinct beginning: ``node``,
    ``formatted`` (the turn), ``start`` and ``length`` in the stream,
    ``position`` of its first character in its conversations, and
    ``loss_from`` and ``loss_to``, the characters to learn from (an
    assistant's text; NULL for others). The second has for each conversation
    (``conv``) its ``nodes`` in order and ``attends``, their stretches of the
    stream: turn ``i`` attends to the first ``i`` of them and to itself.

    Turns are taken by number, then role and text, NULL first; repeated rows
    are turns of their own. A NULL role or text is empty. Rows without a
    conversation id form one conversation.
    """
    rows = conversations.select(
        F.col(id_column).alias("conv"), F.struct(F.col(turn_column).alias("turn"), F.col(role_column).alias("role"), F.col(text_column).alias("text")).alias("t")
    )
    turns = rows.groupBy("conv").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    paths = turns.select(F.to_json(F.struct("conv")).alias("conv"), F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns")).mapInPandas(
        _paths, "conv string, nodes array<binary>, texts array<string>, heads array<int>"
    )
    # Sorted by their paths, conversations are in depth-first order, and each
    # turn belongs where it comes first.
    ranked = stored(paths.orderBy("nodes", "conv").withColumn("rank", F.monotonically_increasing_id()), "conversation-paths")
    each = ranked.select("rank", F.posexplode(F.arrays_zip("nodes", "texts", "heads")).alias("depth", "x")).select("rank", "depth", "x.*")
    before = Window.partitionBy("rank").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    each = each.withColumn("position", F.coalesce(F.sum(F.length("texts")).over(before), F.lit(0)))
    nodes = each.groupBy(F.col("nodes").alias("node")).agg(
        F.min(F.struct("rank", "depth")).alias("place"), F.first("texts").alias("formatted"), F.first("heads").alias("head"), F.first("position").alias("position")
    )
    # Running lengths within each sorted part, and then of the parts.
    laid = stored(nodes.orderBy("place").withColumn("at", F.monotonically_increasing_id()), "turns")
    part, length = F.shiftright("at", 33), F.length("formatted")
    laid = laid.withColumns({"part": part, "length": length})
    parts = laid.groupBy("part").agg(F.sum("length").alias("all"))
    running = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored(parts.select("part", F.coalesce(F.sum("all").over(running), F.lit(0)).alias("offset")), "turn-offsets")
    within = Window.partitionBy("part").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spoken = F.col("head") >= 0
    stream = stored(
        laid.withColumn("end", F.sum("length").over(within)).join(offsets, "part").select(
            "node", "formatted", (F.col("offset") + F.col("end") - F.col("length")).alias("start"), "length", "position",
            F.when(spoken, F.col("head")).alias("loss_from"), F.when(spoken, F.col("length") - len(END)).alias("loss_to"),
        ),
        "turn-stream",
    )
    members = ranked.select(F.from_json("conv", F.lit(f"conv {conversations.schema[id_column].dataType.simpleString()}")).alias("conv"), F.posexplode("nodes").alias("depth", "node"))
    stretch = F.struct("depth", "node", "start", (F.col("start") + F.col("length")).alias("end"))
    views = members.join(stream.select("node", "start", "length"), "node").groupBy("conv").agg(F.array_sort(F.collect_list(stretch)).alias("path"))
    views = views.select(
        "conv.conv", F.col("path.node").alias("nodes"), F.transform("path", lambda p: F.struct(p["start"].alias("start"), p["end"].alias("end"))).alias("attends")
    )
    return stream, views


def _digests(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = []
        for path in frame["path"]:
            formatted = "".join(p["formatted"] for p in path)
            turns = read_turns(formatted)
            learnt = "".join(unescaped(p["formatted"][int(p["loss_from"]) : int(p["loss_to"])]) for p in path if p["loss_from"] is not None)
            whole = "".join(f"{role}\n{text}\n" for role, text in turns)
            rows.append((len(turns), _sha256(whole), len(learnt), _sha256(learnt), len(formatted)))
        out = pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])
        out.insert(0, "place", frame["place"].to_numpy())
        yield out


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode(errors="surrogatepass")).hexdigest()


def conversation_digests(conversations: DataFrame, **columns: str) -> DataFrame:
    """What a reader of the stream gets back for each conversation.

    Returns the conversation's id, its number of turns, a hash of all roles
    and texts, number and hash of the characters to learn from, and the length
    of the formatted conversation.
    """
    stream, views = format_conversations(conversations, **columns)
    id_column = columns.get("id_column", "conv_id")
    turns = views.select(F.struct("conv").alias("place"), F.posexplode("nodes").alias("depth", "node"))
    read = turns.join(stream.select("node", "formatted", "loss_from", "loss_to"), "node").groupBy("place").agg(
        F.array_sort(F.collect_list(F.struct("depth", "formatted", "loss_from", "loss_to"))).alias("path")
    )
    digests = read.select(F.to_json("place").alias("place"), "path").mapInPandas(
        _digests, "place string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
    kind = conversations.schema[id_column].dataType.simpleString()
    return digests.select(F.from_json("place", F.lit(f"conv {kind}"))["conv"].alias(id_column), *digests.columns[1:])
