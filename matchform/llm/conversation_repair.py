"""Cheapest repair of conversations whose turns are missing, repeated, cut off or out of role.

A sound conversation may open with a system turn; then user and assistant take
turns, and the assistant has the last word.  Turns can be kept, given the other
role, deleted or inserted.  Each place between two turns, together with the role
that came last, is a node, and each edit an arc.  A dynamic program gives every
node its cost to the end.  The arcs that keep to that cost are then ranked by
the letters of their edits, and doubled pointers follow the least path: each
round links a node to the one twice as many edits ahead, until the end is
reached.  Two arcs of a node never share a letter, so ranks of one letter
already order all longer audits.

Spark sorts the turns over all partitions and sends on one letter for each.  A
conversation's letters are thus no longer than its audit, and are worked off in
pieces of bounded size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from matchform.session import saved

# Turns that are worked off together.
PIECE = 1 << 16
SPACE = " \t\n\x0b\x0c\r"
RELABEL, DELETE, INSERT, UNFINISHED = 3, 4, 3, 3

# A turn's code is 4 times its role (system, user, assistant, other) plus its fault.
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)
# The last role so far; the next role that may follow it by relabelling or inserting.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWING = np.array([USER, USER, ASSISTANT, USER])
FAR = 1 << 40
# Edits in the order of their letters.
LETTERS = np.frombuffer(b"DIKR", np.uint8)
DELETED, INSERTED, KEPT, RELABELLED = range(4)
END = 16


def _edit_tables() -> tuple[np.ndarray, np.ndarray]:
    """For each code, edit and last role, the cost of the edit and the role after it.  Inserting uses up no turn."""
    cost = np.full((END + 1, 4, 4), FAR)
    after = np.tile(np.arange(4), (END + 1, 4, 1))
    cost[:END, DELETED] = DELETE
    for role, befores in enumerate([[START], [START, SYSTEM, ASSISTANT], [USER]]):
        for fault in (SOUND, TRUNCATED):
            cost[4 * role + fault, KEPT, befores] = UNFINISHED * fault
            after[4 * role + fault, KEPT, befores] = role + 1
    for code in range(END):
        if code % 4 in (SOUND, TRUNCATED):
            cost[code, RELABELLED] = RELABEL + UNFINISHED * (code % 4)
            after[code, RELABELLED] = FOLLOWING
    # A conversation may end before its first turn or after an assistant's.
    cost[END, KEPT, [START, ASSISTANT]] = 0
    return cost, after


COST, AFTER = _edit_tables()


def costs_to_end(codes: np.ndarray, sizes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The least cost from each place and last role to the end.

    ``codes`` holds the turns of all pieces and one more place for each piece's
    end, where the costs are ``ends``.  The pieces are worked off side by side.
    """
    last = np.cumsum(sizes + 1) - 1
    costs = np.zeros((len(codes), 4), np.int64)
    costs[last] = ends
    longest = np.argsort(-sizes, kind="stable")
    for step in range(1, int(sizes.max(initial=0)) + 1):
        at = last[longest[: np.count_nonzero(sizes >= step)]] - step
        code = codes[at]
        taken = COST[code] + np.take_along_axis(costs[at + 1][:, None], AFTER[code], 2)
        least = taken.min(1)
        once = INSERT + least[:, FOLLOWING]
        costs[at] = np.minimum(least, np.minimum(once, INSERT + once[:, FOLLOWING]))
    return costs


def least_paths(codes: np.ndarray, sizes: np.ndarray, costs: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nodes on each piece's least path in order, the edit at each node, and the role that each piece ends with.

    Node ``4 * place + role`` stands for a place and the last role before it.
    """
    last = np.cumsum(sizes + 1) - 1
    places = np.arange(len(codes))
    following = np.minimum(places + 1, len(codes) - 1)
    taken = COST[codes] + np.take_along_axis(costs[following][:, None], AFTER[codes], 2)
    taken[:, INSERTED] = INSERT + costs[:, FOLLOWING]
    edit = np.argmax(taken == costs[:, None], 1)
    role = np.take_along_axis(AFTER[codes], edit[:, None], 1)[:, 0]
    ahead = np.where(edit == INSERTED, 4 * places[:, None] + FOLLOWING, 4 * following[:, None] + role)
    ahead[last] = 4 * last[:, None] + np.arange(4)
    ahead, edit = ahead.ravel(), edit.ravel()

    starts = 4 * (last - sizes) + begins
    on_path = np.zeros(len(ahead), bool)
    on_path[starts] = True
    ended = np.zeros(len(ahead), bool)
    ended[4 * last[:, None] + np.arange(4)] = True
    length = (~ended).astype(np.int64)
    while True:
        on_path[ahead[np.flatnonzero(on_path)]] = True
        if ended[ahead[starts]].all():
            break
        length += length[ahead]
        ahead = ahead[ahead]
    nodes = np.flatnonzero(on_path & ~ended)
    # Where turns are inserted, several nodes share a place; the first has the highest cost.
    nodes = nodes[np.lexsort((-costs.ravel()[nodes], nodes // 4))]
    return nodes, edit[nodes], ahead[starts] % 4


def repair_codes(conversations: list[list[np.ndarray]]) -> Iterator[tuple[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]]]:
    """For each conversation its least cost, and for each of its pieces the edits, their places and the roles before them."""
    conversations = [[*pieces[:-1], np.append(pieces[-1], END)] for pieces in conversations]
    ends = [[np.zeros(4, np.int64)] for _ in conversations]

    def laid_out(number: int) -> tuple[list[int], np.ndarray, np.ndarray]:
        here = [k for k, pieces in enumerate(conversations) if len(pieces) > number]
        sizes = np.array([len(conversations[k][number]) for k in here])
        return here, np.concatenate([np.append(conversations[k][number], END) for k in here]), sizes

    most = max(map(len, conversations), default=0)
    for number in reversed(range(most)):
        here, codes, sizes = laid_out(number)
        costs = costs_to_end(codes, sizes, np.array([ends[k][-1] for k in here]))
        for k, first in zip(here, np.cumsum(sizes + 1) - sizes - 1):
            ends[k].append(costs[first])
    total = [found[-1][START] for found in ends]
    begins = np.full(len(conversations), START)
    paths: list[list] = [[] for _ in conversations]
    for number in range(most):
        here, codes, sizes = laid_out(number)
        if number:
            costs = costs_to_end(codes, sizes, np.array([ends[k][-2 - number] for k in here]))
        nodes, edits, begins[here] = least_paths(codes, sizes, costs, begins[here])
        firsts = np.cumsum(sizes + 1) - sizes - 1
        for k, first, low, high in zip(here, firsts, *np.searchsorted(nodes // 4, [firsts, firsts + sizes])):
            paths[k].append((edits[low:high], nodes[low:high] // 4 - first, nodes[low:high] % 4))
    for cost, path in zip(total, paths):
        edits, places, roles = path[-1]
        path[-1] = edits[:-1], places[:-1], roles[:-1]
        yield int(cost), path


def _findings(pieces: list[dict], cost: int, path: list) -> dict:
    codes = np.concatenate([np.frombuffer(piece["codes"].encode(), np.uint8) for piece in pieces]) - 65
    roles, faults = codes // 4, codes % 4
    legal = ((roles[1:] == 1) & ((roles[:-1] == 0) | (roles[:-1] == 2))) | ((roles[:-1] == 1) & (roles[1:] == 2))
    turns = []
    for piece, (edits, places, before) in zip(pieces, path):
        left = edits != DELETED
        changed = (edits == INSERTED) | (edits == RELABELLED)
        role = np.where(changed, np.where(FOLLOWING[before] == USER, "user", "assistant"), None)
        row = np.where(edits == INSERTED, None, piece["row"] + places)
        turns += [{"row": r, "role": name} for r, name in zip(row[left], role[left])]
    return {
        "blank": int((faults == BLANK).sum()),
        "duplicate": int((faults == DUPLICATE).sum()),
        "truncated": int((faults == TRUNCATED).sum()),
        "illegal": int((~legal).sum()),
        "cost": cost,
        "audit": b"".join(LETTERS[edits].tobytes() for edits, _, _ in path).decode(),
        "turns": turns,
    }


def _coded(rows: DataFrame) -> DataFrame:
    """Each turn's code as a letter; of turns with the same role and text, all but the first are duplicates."""
    first = rows.groupBy("same").agg(F.min("row").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    role = F.coalesce(F.array_position(F.array(*map(F.lit, "sua")), F.substring("role", 1, 1)), F.lit(0))
    fault = F.when(F.col("ending") == "", BLANK).when(F.col("row") > F.col("first"), DUPLICATE).when(~F.col("ending").isin(*".!?"), TRUNCATED).otherwise(SOUND)
    code = F.char(65 + 4 * F.when(role == 0, 3).otherwise(role - 1) + fault)
    return rows.join(first, "same", "left").select("conv_id", "row", code.alias("code"))


def repair(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair each conversation at the least cost; of several cheapest repairs, the one whose audit sorts first.

    Returns two tables.  The first has one row for each conv_id: ``gaps`` (turn
    numbers missing between the first and the last), the numbers of ``blank``,
    ``duplicate`` and ``truncated`` turns by their first fault, ``illegal``
    pairs of neighbours, the ``cost`` and the ``audit``, which has a letter for
    each edit: Keep, Relabel, Delete or Insert.  The second holds the repaired
    turns: conv_id, position, role and text.

    Turns follow their numbers, null first; turns with one number follow role
    and text.  A null text is blank, and a null role is none of the known ones.
    Rows with a null conv_id form one conversation.  Repeated rows are
    duplicates.  An empty table has no rows in either result; other columns are
    ignored.
    """
    ending = F.right(F.rtrim(F.coalesce("text", F.lit("")), F.lit(SPACE)), F.lit(1))
    kept = conversations.select("conv_id", "turn", F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"))
    same = F.sha2(F.to_json(F.struct("conv_id", "role", "text")).cast("binary"), 256)
    keys = ["conv_id", "turn", "role", "text"]
    # The input's order only splits large groups of equal rows.
    placed = kept.withColumn("input", F.monotonically_increasing_id()).repartitionByRange(*keys, "input").sortWithinPartitions(*keys, "input")
    rows = saved(placed.select(*keys, ending.alias("ending"), same.alias("same"), F.monotonically_increasing_id().alias("row")), "turns")

    letters = F.array_sort(F.collect_list(F.struct("row", "code")))
    pieces = _coded(rows).groupBy("conv_id", F.floor(F.col("row") / PIECE).alias("piece")).agg(letters.alias("letters"))
    pieces = pieces.select("conv_id", F.struct(F.col("letters")[0]["row"].alias("row"), F.array_join("letters.code", "").alias("codes")).alias("piece"))
    coded = pieces.groupBy("conv_id").agg(F.array_sort(F.collect_list("piece")).alias("pieces"))
    schema = "blank long, duplicate long, truncated long, illegal long, cost long, audit string, turns array<struct<row:long,role:string>>"

    def run(batches):
        for batch in batches:
            waiting, size = 0, 0
            for k, pieces in enumerate(batch.column("pieces")):
                size += sum(len(piece["codes"].as_py()) for piece in pieces)
                if size >= PIECE or k == len(batch) - 1:
                    yield _repaired(batch.slice(waiting, k + 1 - waiting))
                    waiting, size = k + 1, 0

    conv_id = rows.schema["conv_id"].dataType.simpleString()
    found = saved(coded.mapInArrow(run, f"conv_id {conv_id}, {schema}"), "repairs")

    number = F.col("turn")
    gaps = rows.groupBy(F.col("conv_id").alias("id")).agg(F.coalesce(F.max(number) - F.min(number) + 1 - F.countDistinct(number), F.lit(0)).alias("gaps"))
    report = found.join(gaps, F.col("conv_id").eqNullSafe(F.col("id"))).select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    edited = found.select("conv_id", F.posexplode("turns").alias("position", "edit")).select("conv_id", "position", "edit.row", F.col("edit.role").alias("new_role"))
    turns = edited.join(rows.select("row", "role", "text"), "row", "left")
    return report, turns.select("conv_id", "position", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def _repaired(batch: pa.RecordBatch) -> pa.RecordBatch:
    conversations = batch.column("pieces").to_pylist()
    codes = [[np.frombuffer(piece["codes"].encode(), np.uint8) - 65 for piece in pieces] for pieces in conversations]
    found = [_findings(pieces, cost, path) for pieces, (cost, path) in zip(conversations, repair_codes(codes))]
    turns = pa.list_(pa.struct([("row", pa.int64()), ("role", pa.string())]))
    kinds = dict.fromkeys(["blank", "duplicate", "truncated", "illegal", "cost"], pa.int64()) | {"audit": pa.string(), "turns": turns}
    columns = [pa.array([row[name] for row in found], kind) for name, kind in kinds.items()]
    return pa.RecordBatch.from_arrays([batch.column("conv_id"), *columns], ["conv_id", *kinds])


def conversation_digests(turns: DataFrame) -> DataFrame:
    """For each conv_id the SHA-256 of its turns, as lines of ``role:text`` in order.

    Turns are read in order and never held together, so a conversation can be of any length.
    """
    lines = turns.select("conv_id", "position", F.concat_ws(":", "role", "text").alias("line"))
    ordered = lines.repartition("conv_id").sortWithinPartitions("conv_id", "position")

    def run(batches):
        current, digest = None, None
        for batch in batches:
            ids, hashes = [], []
            for conv_id, position, line in zip(*(column.to_pylist() for column in batch.columns)):
                if position:
                    digest.update(b"\n")
                else:
                    if digest:
                        ids.append(current)
                        hashes.append(digest.hexdigest())
                    current, digest = conv_id, hashlib.sha256()
                digest.update(line.encode())
            yield pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(hashes, pa.string())], ["conv_id", "digest"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([digest.hexdigest()])], ["conv_id", "digest"])

    kind = to_arrow_type(turns.schema["conv_id"].dataType)
    return ordered.mapInArrow(run, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, digest string")
