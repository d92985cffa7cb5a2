"""Chat transcripts with missing or unreliable speaker names, turned into canonical turns.

A hidden Markov model reads each conversation line by line. It sees the speaker
name that a line starts with, if any, and how the line is written (length,
question or not, after an empty line or not). Its hidden states say which role
speaks, and whether the line starts a turn or goes on with one. Viterbi's
algorithm finds the likeliest states. How roles follow each other and how their
lines look is counted on the stored turns whose role is given.

A text with a given role is one turn, of which the first line speaks for all,
unless it starts with that role's name and names another one further down.

Stored turns are numbered in order and dealt out in chunks of consecutive
numbers, so a conversation of any length is shared by many tasks. For a
conversation that crosses chunks, each chunk first reports the best score from
every state at its start to every state at its end; these small tables fix the
states at the borders.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.llm.common import small_or_shuffled, staged
from tablesync.operators.ids import assign_ids
from tablesync.sinks.workspace import Workspace

ROLES = ("system", "user", "assistant")
#: Names that transcripts give each role.
NAMES = {
    "system": ("system", "instructions", "developer"),
    "user": ("user", "human", "customer", "question", "q"),
    "assistant": ("assistant", "ai", "bot", "model", "agent", "answer", "a"),
}
#: A role's name, or up to three words of which the first has a capital, and a colon.
MARKER = (rf"^\s*((?i:{'|'.join(name for names in NAMES.values() for name in names)})(?=\s*:)"
          r"|\p{Lu}[\p{L}\p{N}_.'-]*(?: [\p{L}\p{N}_.'-]+){0,2}(?=:\s))\s*:\s*")
#: What a line starts with: the name of a role (0 to 2), another name, or none, after an empty line or not.
OTHER, AFTER_BLANK, PLAIN = 3, 4, 5
#: Where a line stands: first in a stored turn of a given role (0 to 2) or of none, or further down.
UNTOLD, LATER = 3, 4
#: Chances of what a line starts with: its role's name, each other role's name, another name, and none as above.
STARTS_TOLD = (0.06, 0.005, 0.03, 0.0, 0.9)
STARTS_UNTOLD = (0.5, 0.02, 0.2, 0.0, 0.26)
STARTS_LATER = (0.5, 0.02, 0.2, 0.2, 0.06)
GOES_ON = (0.01, 0.01, 0.002, 0.15, 0.8)
#: How often a given role is right, how often a line further down starts a turn, and stored turns of a chunk.
RELIABLE = 0.97
NEW_TURN = 0.3
CHUNK = 10_000
SIZES = 6
NEVER = -1e9


def role_number(name: Column) -> Column:
    """The role's place in ``ROLES``, or their number for no known name."""
    name, found = F.lower(F.trim(name)), F.lit(len(ROLES))
    for i, role in enumerate(ROLES):
        found = F.when(name.isin(*NAMES[role]), i).otherwise(found)
    return found


def observed(turns: DataFrame) -> DataFrame:
    """``row``, ``conv_id``, ``told`` (the given role) and, of each line of ``text``, ``starts`` and ``styles``.

    A NULL text is one empty line. Names other than a role's count only in
    texts that start with a name, since prose has lines like "Note: …" too.
    """
    def start(line: Column, i: Column) -> Column:
        name = F.regexp_extract(line, MARKER, 1)
        role = role_number(name)
        blank = (i > 0) & (F.trim(F.get("lines", i - 1)) == "")
        return F.when(role < len(ROLES), role).when((name != "") & F.col("named"), OTHER).when(
            blank, AFTER_BLANK).otherwise(PLAIN)

    def style(line: Column) -> Column:
        size = F.least(F.lit(SIZES - 1), F.floor(F.log2(F.length(line) / 16 + 1))).cast("int")
        return size * 2 + line.contains("?").cast("int")

    lines = turns.select("row", "conv_id", role_number(F.coalesce("role", F.lit(""))).alias("told"),
                         F.split(F.coalesce("text", F.lit("")), "\n").alias("lines"))
    return lines.withColumn("named", F.get("lines", F.lit(0)).rlike(MARKER)).select(
        "row", "conv_id", "told", F.transform("lines", start).alias("starts"), F.transform("lines", style).alias("styles"))


def codes(seen: DataFrame) -> DataFrame:
    """``row``, ``conv_id`` and ``shown``: one number for each line that the model reads."""
    first, told = F.get("starts", F.lit(0)), F.col("told")
    alone = (told < UNTOLD) & ~((first == told) & F.exists("starts", lambda s: (s < len(ROLES)) & (s != told)))
    lines = F.arrays_zip(F.when(alone, F.slice("starts", 1, 1)).otherwise(F.col("starts")).alias("start"),
                         F.when(alone, F.slice("styles", 1, 1)).otherwise(F.col("styles")).alias("style"))
    return seen.select("row", "conv_id", F.transform(lines, lambda line, i: (
        F.when(i == 0, told).otherwise(LATER) * (PLAIN + 1) + line["start"]) * (2 * SIZES) + line["style"]).alias("shown"))


def fitted(seen: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Log scores: of a state (column) after another (row; the last row: at the start), and of what each line shows.

    The first states start a turn of each role, the others go on with one.
    """
    roles = len(ROLES)
    given = seen.where(F.col("told") < roles)
    before = given.select((F.col("row") + 1).alias("row"), F.col("conv_id").alias("before"), F.col("told").alias("last"))
    pairs = given.join(before, "row", "left").select("told", F.when(
        F.col("conv_id").eqNullSafe(F.col("before")) & F.col("last").isNotNull(), F.col("last")).otherwise(-1).alias("last"))
    follow, styles = np.ones((roles + 1, roles)), np.ones((2, roles, 2 * SIZES))
    for r in pairs.groupBy("last", "told").count().collect():
        follow[r["last"], r["told"]] += r["count"]
    lines = given.select("told", F.posexplode("styles").alias("line", "style"))
    for r in lines.groupBy("told", (F.col("line") > 0).cast("int").alias("later"), "style").count().collect():
        styles[r["later"], r["told"], r["style"]] += r["count"]
    follow, styles = np.log(follow / follow.sum(1, keepdims=True)), np.log(styles / styles.sum(2, keepdims=True))

    moves = np.full((2 * roles + 1, 2 * roles), NEVER)
    moves[:, :roles] = np.vstack([follow[:-1], follow[:-1], follow[-1:]])
    for role in range(roles):
        moves[[role, roles + role], roles + role] = 0.0
    shows = np.full((LATER + 1, PLAIN + 1, 2 * SIZES, 2 * roles), NEVER)
    for role in range(roles):
        def chance(of: tuple[float, ...], start: int) -> float:
            return np.log(max(of[0 if start == role else 1 if start < roles else start - 1], 1e-12))

        for start in range(PLAIN + 1):
            for told in range(roles):
                right = np.log(RELIABLE if told == role else (1 - RELIABLE) / (roles - 1))
                shows[told, start, :, role] = right + chance(STARTS_TOLD, start) + styles[0, role]
            shows[UNTOLD, start, :, role] = chance(STARTS_UNTOLD, start) + styles[0, role]
            shows[LATER, start, :, role] = np.log(NEW_TURN) + chance(STARTS_LATER, start) + styles[0, role]
            shows[LATER, start, :, roles + role] = np.log(1 - NEW_TURN) + chance(GOES_ON, start) + styles[1, role]
    return moves, shows.reshape(-1, 2 * roles)


def best_path(moves: np.ndarray, scores: np.ndarray, before: int, end: int) -> list[int]:
    """The likeliest states of consecutive lines after state ``before`` (-1: a start), ending in ``end`` (-1: any)."""
    at, back = moves[before] + scores[0], []
    for score in scores[1:]:
        step = at[:, None] + moves[:-1]
        back.append(step.argmax(0))
        at = step.max(0) + score
    path = [int(at.argmax()) if end < 0 else end]
    for came in reversed(back):
        path.append(int(came[path[-1]]))
    return path[::-1]


def border_scores(moves: np.ndarray, scores: np.ndarray, starts: bool) -> np.ndarray:
    """Best score from each state before the lines (one row if they start a conversation) to each state of the last."""
    table = (moves[-1:] if starts else moves[:-1]) + scores[0]
    for score in scores[1:]:
        table = (table[:, :, None] + moves[None, :-1]).max(1) + score
    return table


def recovered_turns(seen: DataFrame, moves: np.ndarray, shows: np.ndarray, workspace: Workspace) -> DataFrame:
    """``row``, and of each turn found in it the first line (``at``) and the role's place in ``ROLES`` (``roles``)."""
    states = moves.shape[1]
    seen = seen.withColumn("chunk", F.expr(f"row div {CHUNK}"))
    parts = seen.groupBy("conv_id", "chunk").agg(F.min("row").alias("first"))
    crossing = parts.groupBy("conv_id").agg(F.count(F.lit(1)).alias("n"), F.min("first").alias("start")).where("n > 1")
    crossing = staged(crossing.drop("n"), workspace, "crossing")
    of_long = seen.join(small_or_shuffled(crossing), seen["conv_id"].eqNullSafe(crossing["conv_id"])).drop(
        crossing["conv_id"])

    def summary(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("row")
        table = border_scores(moves, shows[np.concatenate(frame["shown"])], frame["row"].iloc[0] == frame["start"].iloc[0])
        return pd.DataFrame({"conv": [frame["start"].iloc[0]], "chunk": [frame["chunk"].iloc[0]],
                             "table": [table.ravel().tolist()]})

    def borders(frame: pd.DataFrame) -> pd.DataFrame:
        """The state at the end of each chunk: forward over the chunks' tables, then back from the best end."""
        frame = frame.sort_values("chunk")
        tables = [np.reshape(t, (-1, states)) for t in frame["table"]]
        at, back = tables[0][0], []
        for table in tables[1:]:
            step = at[:, None] + table
            back.append(step.argmax(0))
            at = step.max(0)
        ends = [int(at.argmax())]
        for came in reversed(back):
            ends.append(int(came[ends[-1]]))
        ends = ends[::-1]
        return pd.DataFrame({"conv": frame["conv"], "chunk": frame["chunk"], "before": [-1, *ends[:-1]], "last": ends})

    fixed = of_long.groupBy("start", "chunk").applyInPandas(summary, "conv long, chunk long, table array<double>")
    fixed = staged(fixed.groupBy("conv").applyInPandas(borders, "conv long, chunk long, before int, last int"),
                   workspace, "borders")
    # A chunk holds at most the end of one long conversation, the start of another, or the middle of one.
    begun = parts.join(crossing, parts["conv_id"].eqNullSafe(crossing["conv_id"])).select("chunk", "first", F.col(
        "start").alias("conv"))
    known = staged(begun.join(fixed, ["conv", "chunk"]).select(F.col("first").alias("row"), "before", "last"),
                   workspace, "known")

    def decode(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("row")
        conv, scores = frame["conv_id"].to_numpy(), shows[np.concatenate(frame["shown"])]
        edge = np.cumsum([0, *map(len, frame["shown"])])
        new = np.flatnonzero(np.append(True, (conv[1:] != conv[:-1]) & ~(pd.isna(conv[1:]) & pd.isna(conv[:-1]))))
        before, last, path = frame["before"].to_numpy(), frame["last"].to_numpy(), []
        for a, b in zip(new, np.append(new[1:], len(frame))):
            path += best_path(moves, scores[edge[a]:edge[b]], int(before[a]), int(last[a]))
        found = [[(i, state) for i, state in enumerate(path[a:b]) if state < len(ROLES)] for a, b in zip(edge, edge[1:])]
        return pd.DataFrame({"row": frame["row"], "at": [[i for i, _ in turns] for turns in found],
                             "roles": [[role for _, role in turns] for turns in found]})

    given = seen.join(small_or_shuffled(known), "row", "left").na.fill(-1, ["before", "last"])
    return given.groupBy("chunk").applyInPandas(decode, "row long, at array<int>, roles array<int>")


def canonical_turns(conversations: DataFrame, workspace: Workspace) -> DataFrame:
    """``conv_id``, ``turn``, ``part`` (from 0 within the stored turn), ``role``, ``speaker`` and ``rendered`` of every turn.

    The name that a turn starts with moves from its text to ``speaker`` if it
    names the turn's role, or if the text has several speakers. Any other
    stays in the text. Repeated turns stay and are read in a row. An empty table
    gives an empty result.
    """
    turns = conversations.select("conv_id", "turn", "role", "text", F.xxhash64("text").alias("code"))
    numbered = assign_ids(turns, "row", -1, ["conv_id", "turn", "role", "code"], workspace, rows_per_partition=5 * CHUNK)
    seen = staged(observed(numbered), workspace, "lines")
    found = recovered_turns(codes(seen), *fitted(seen), workspace)
    lines = numbered.join(found, "row").select("conv_id", "turn", "at", "roles", F.split(
        F.coalesce("text", F.lit("")), "\n").alias("lines"), F.posexplode("at").alias("part", "first"))
    after = F.coalesce(F.get("at", F.col("part") + 1), F.size("lines"))
    parts = lines.select("conv_id", "turn", "part", F.get("roles", F.col("part")).alias("number"), F.size("at").alias(
        "turns"), F.array_join(F.slice("lines", F.col("first") + 1, after - F.col("first")), "\n").alias("body"))
    name = F.regexp_extract("body", MARKER, 1)
    named = role_number(name)
    speaks = (name != "") & ((named == F.col("number")) | (named == len(ROLES)) & (F.col("turns") > 1))
    role = F.get(F.array(*(F.lit(r) for r in ROLES)), F.col("number"))
    return parts.select("conv_id", "turn", "part", role.alias("role"), F.when(speaks, name).alias("speaker"), F.concat(
        F.lit("<|"), role, F.lit("|>\n"), F.trim(F.when(speaks, F.regexp_replace("body", MARKER, "")).otherwise(
            F.col("body"))), F.lit("\n<|end|>")).alias("rendered"))
