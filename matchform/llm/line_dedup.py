"""Remove lines that repeat earlier lines of the corpus, exactly or nearly.

Lines are compared as sets of words, by an exact similarity join.  The words of
a line are ordered from rare to frequent.  Two similar lines must then share a
word within a short prefix, so lines meet only in lists of their prefix words.
Lengths, positions in the prefix and a parity mark of the whole set rule out
most meetings.  Lines that still have a partner in a list meet there again with
all their words.  Each list counts the links of its lines, and a pair counts
only in the list of the first word that it shares, so no row is ever made for a
pair.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.llm.common import row_key
from matchform.llm.words import WHITE_SPACE, Slice, mix, split_words, text_slices
from matchform.session import saved

SIMILARITY_PERCENT = 80
# Words are counted in this many places; words that share one only order less well.
COUNT_PLACES = 1 << 21
# Longer lists are split into blocks of about this many sets and words, and every two blocks meet in a task of their own.
BLOCK_SETS = 2048
BLOCK_WORDS = 1 << 21
# Pairs that a task compares at once.
PAIRS_AT_ONCE = 1 << 20

_LINE = "row_key long, doc_id long, line int, set_key long, size int, even long, odd long, own int, often int, prefix array<long>"


def _place(key: np.ndarray) -> np.ndarray:
    return (key % np.uint64(COUNT_PLACES)).astype(np.int64)


def _lines(column: pa.Array) -> pa.ListArray:
    return pc.split_pattern(pc.fill_null(column.cast(pa.string()), ""), "\n")


def _grade(counts: np.ndarray) -> np.ndarray:
    """Counts in steps of less than one percent, below 2^13; 0 for words that occur once."""
    return ((np.maximum(counts, 1).astype(np.float32).view(np.uint32) >> np.uint32(16)) - np.uint32(0x3F80)).astype(np.uint16)


def _word_grades(docs: DataFrame) -> np.ndarray:
    """For each place, the grade of how often its words occur, over all documents."""

    def count(batches):
        total = np.zeros(COUNT_PLACES, np.int64)
        for batch in batches:
            for part in text_slices(batch.column(0)):
                total += np.bincount(_place(split_words(part).key), minlength=COUNT_PLACES)
        places = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(total[places])], names=["place", "n"])

    found = docs.select(F.col("text").cast("string")).mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(COUNT_PLACES, np.int64)
    out[np.array(found["place"], np.int64)] = np.array(found["n"], np.int64)
    return _grade(out)


def _rarest_first(part: Slice, grades: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, keys and grades of the distinct words of each row, rare words before frequent ones."""
    words = split_words(part)
    times = grades[_place(words.key)]
    # A slice has at most 2^20 rows with words, so one number holds the row, the grade and half of the key.
    number = np.cumsum(np.diff(words.row, prepend=words.row[:1]) != 0).astype(np.uint64)
    rank = number << np.uint64(44) | times.astype(np.uint64) << np.uint64(31) | words.key >> np.uint64(33)
    order = np.argsort(rank)
    if ((np.diff(rank[order]) == 0) & (np.diff(words.key[order]) != 0)).any():
        order = np.lexsort((words.key, rank))
    row, key, times = words.row[order], words.key[order], times[order]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (row[1:] != row[:-1])
    return row[new], key[new], times[new]


def _describe(grades: np.ndarray, percent: int):
    """One row for each line with words: its place, set, parity marks and rarest words.

    ``often`` counts the last words of the prefix that occur often enough to have a long list.
    """
    frequent = _grade(np.array([BLOCK_SETS]))[0]

    def run(batches):
        for batch in batches:
            lists = _lines(batch.column("text"))
            lines, parent = lists.flatten(), np.array(pc.list_parent_indices(lists), np.int64)
            number = np.arange(len(lines)) - np.searchsorted(parent, parent)
            for part in text_slices(lines):
                row, key, times = _rarest_first(part, grades)
                size = np.bincount(row, minlength=part.rows)
                full = np.flatnonzero(size)
                if not len(full):
                    continue
                start = (np.cumsum(size) - size)[full]
                size = size[full]
                bit = np.uint64(1) << (mix(key) & np.uint64(63))
                half = (mix(key) >> np.uint64(6)) & np.uint64(1)
                even, odd = (np.bitwise_xor.reduceat(np.where(half == h, bit, np.uint64(0)), start) for h in (0, 1))
                length = size - -(-percent * size // 100) + 1
                # A set that is too small to be similar to one with a word more is similar to no other set.
                length[100 * size < percent * (size + 1)] = 0
                within = np.arange(len(key)) - np.repeat(start, size)
                # Words that no other line holds come first and lead to no meeting.
                own = np.add.reduceat((times == 0).astype(np.int64), start)
                own = np.minimum(own, length)
                inside = (within >= np.repeat(own, size)) & (within < np.repeat(length, size))
                prefix = key[inside]
                often = np.add.reduceat((inside & (times >= frequent)).astype(np.int32), start, dtype=np.int32)
                length -= own
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch.column(c).take(pa.array(parent[part.first + full])) for c in ("row_key", "doc_id")),
                        pa.array(number[part.first + full].astype(np.int32)),
                        pa.array(mix(np.add.reduceat(mix(key), start) + size.astype(np.uint64)).view(np.int64)),
                        pa.array(size.astype(np.int32)),
                        pa.array(even.view(np.int64)),
                        pa.array(odd.view(np.int64)),
                        pa.array(own.astype(np.int32)),
                        pa.array(often),
                        pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(length)).astype(np.int32)), pa.array(prefix.view(np.int64))),
                    ],
                    names=["row_key", "doc_id", "line", "set_key", "size", "even", "odd", "own", "often", "prefix"],
                )

    return run


def _chosen_sets(grades: np.ndarray):
    """The words, rare ones first, of each line that ``chosen`` lists."""

    def run(batches):
        for batch in batches:
            lists, chosen = _lines(pc.struct_field(batch.column("row"), "text")), batch.column("chosen")
            wanted = chosen.flatten()
            set_key, line = (pc.struct_field(wanted, c) for c in ("set_key", "line"))
            parent = pc.list_parent_indices(chosen)
            at = np.array(lists.offsets, np.int64)[np.array(parent, np.int64)] + np.array(line, np.int64)
            doc_id = pc.struct_field(batch.column("row"), "doc_id").cast(pa.int64())
            named = [set_key, doc_id.take(parent), batch.column("row_key").take(parent), line]
            for part in text_slices(lists.values.take(pa.array(at))):
                row, key, _ = _rarest_first(part, grades)
                ends = np.append(0, np.cumsum(np.bincount(row, minlength=part.rows))).astype(np.int32)
                words = pa.ListArray.from_arrays(pa.array(ends), pa.array(key.view(np.int64)))
                columns = [*(c.slice(part.first, part.rows) for c in named), words]
                yield pa.RecordBatch.from_arrays(columns, names=["set_key", "doc_id", "row_key", "line", "words"])

    return run


def _whole_lists(batches, rows: int):
    """Join sorted batches into tables of about ``rows`` rows that hold whole lists; adds each row's list number."""
    waiting = []
    for batch in chain(batches, [None]):
        if batch is not None:
            waiting.append(batch)
            if sum(map(len, waiting)) < rows:
                continue
        if not sum(map(len, waiting)):
            return
        table = pa.Table.from_batches(waiting).combine_chunks()
        of = np.array(table.column("meeting"), np.int64) >> 2
        end = len(of) if batch is None else int(np.searchsorted(of, of[-1]))
        waiting = table.slice(end).to_batches()
        if end:
            yield table.slice(0, end), np.cumsum(np.diff(of[:end], prepend=of[0]) != 0)


def _near_in_size(of: np.ndarray, size: np.ndarray, position: np.ndarray, percent: int):
    """Pairs of rows of one list, in runs, whose sizes and positions allow them to be similar; rows are sorted by list and size."""
    most = (100 + percent) * (size - position) // percent - size
    end = np.searchsorted(of << 32 | size, of << 32 | np.maximum(most, 0), "right")
    partners = np.maximum(end - np.arange(len(of)) - 1, 0)
    total = np.cumsum(partners)
    first = 0
    while first < len(of):
        done = total[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(total, done + PAIRS_AT_ONCE, "right")))
        n = partners[first:last]
        a = np.repeat(np.arange(first, last), n)
        b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(n) - n, n)
        fits = (100 + percent) * (size[b] - position[b]) >= percent * (size[a] + size[b])
        yield a[fits], b[fits]
        first = last


def _with_partners(percent: int):
    """The rows that pass all filters together with another row of their list."""

    def run(batches):
        for table, of in _whole_lists(batches, 1 << 17):
            column = lambda c: np.array(table.column(c), np.int64)
            size, position = column("place") >> 32, column("place") & 0xFFFFFFFF
            order = np.lexsort((size, of))
            size, position = size[order], position[order]
            side, before, even, odd = (column(c)[order] for c in ("meeting", "before", "even", "odd"))
            side &= 3
            met = np.zeros(len(of), bool)
            for a, b in _near_in_size(of[order], size, position, percent):
                # Lines that also share the word before this one meet in an earlier list.
                new = ((before[a] != before[b]) | (before[a] == 0)) & ((side[a] == 0) | (side[a] != side[b]))
                a, b = a[new], b[new]
                # Each word that only one side holds flips one bit.
                apart = np.bitwise_count(even[a] ^ even[b]).astype(np.int64) + np.bitwise_count(odd[a] ^ odd[b])
                both = size[a] + size[b]
                near = (100 + percent) * (both - apart) >= 2 * percent * both
                met[a[near]] = met[b[near]] = True
            kept = table.select(["meeting", "set_key", "place"]).take(pa.array(np.sort(order[met])))
            yield from kept.to_batches()

    return run


def _words_in_common(row: np.ndarray, key: np.ndarray, rows: int) -> np.ndarray:
    """For every two rows, how many keys they share."""
    _, place, times = np.unique(key, return_inverse=True, return_counts=True)
    # Only keys that two rows have in common need a column.
    column = np.cumsum(times > 1) - 1
    both = np.flatnonzero(times[place] > 1)
    place, row = column[place[both]], row[both]
    common = np.zeros((rows, rows), np.float32)
    columns = int(column[-1]) + 1 if len(column) else 0
    for first in range(0, columns, 2048):
        part = slice(None) if columns <= 2048 else (place >= first) & (place < first + 2048)
        held = np.zeros((rows, min(2048, columns - first)), np.float32)
        held[row[part], place[part] - first] = 1
        common += held @ held.T
    return common


def _links_in_lists(percent: int):
    """For each line, its links within a list, and whether one of them occurs earlier in the corpus."""

    def run(batches):
        for table, of in _whole_lists(batches, 1 << 12):
            lists = table.column("words").combine_chunks()
            words, size = np.array(lists.flatten(), np.int64), np.array(pc.list_value_length(lists), np.int64)
            starts = np.append(0, np.cumsum(size))
            side, position = np.array(table.column("meeting"), np.int64) & 3, np.array(table.column("place"), np.int64) & 0xFFFFFFFF
            doc_id = table.column("doc_id")
            place = table.column("line"), table.column("row_key"), pc.fill_null(doc_id, 0), pc.is_valid(doc_id)
            rank = np.empty(len(of), np.int64)
            rank[np.lexsort([np.array(c, np.int64) for c in place])] = np.arange(len(of))
            links, late = np.zeros(len(of), np.int64), np.zeros(len(of), bool)
            edges = np.append(np.flatnonzero(np.diff(of, prepend=-1)), len(of))
            for low, high in zip(edges[:-1], edges[1:], strict=True):
                n, here = high - low, slice(low, high)
                if n < 2:
                    continue
                key, row = words[starts[low] : starts[high]], np.repeat(np.arange(n), size[here])
                common = _words_in_common(row, key, n)
                linked = (100 + percent) * common >= percent * (size[here, None] + size[here])
                linked &= (side[here, None] == 0) | (side[here, None] != side[here])
                np.fill_diagonal(linked, False)
                if not linked.any():
                    continue
                # A pair that shares a rarer word is counted in that word's list.
                early = np.arange(len(key)) - np.repeat(starts[low:high] - starts[low], size[here]) < position[here][row]
                linked &= _words_in_common(row[early], key[early], n) == 0
                links[here] = linked.sum(axis=1)
                late[here] = (linked & (rank[here] < rank[here, None])).any(axis=1)
            found = np.flatnonzero(links)
            lines = table.select(["row_key", "line"]).take(pa.array(found))
            yield from lines.append_column("links", pa.array(links[found])).append_column("late", pa.array(late[found])).to_batches()

    return run


def _prefix_lists(sets: DataFrame) -> DataFrame:
    """One row for each set and prefix word, and for each block that a long list's row must meet.

    ``meeting`` names the list; its lowest two bits are 0 where all rows meet
    each other, else 1 or 2, and then only rows that differ meet.  ``place``
    holds the size of the set and, in the lower half, the word's position.
    """
    words = sets.select("set_key", "size", "even", "odd", "own", "prefix", F.posexplode("prefix").alias("at", "word"))
    frequent = sets.where("often > 0").select("size", F.explode(F.slice("prefix", F.size("prefix") - F.col("often") + 1, F.col("often"))).alias("word"))
    long = frequent.groupBy("word").agg(F.count("*").alias("n"), F.sum("size").alias("words"))
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK_SETS, F.col("words") / BLOCK_WORDS)).cast("int")
    long = saved(long.select("word", blocks.alias("blocks")).where("blocks > 1"), "long-lists")
    named = words.select(
        "word", "set_key", "even", "odd",
        (F.shiftleft(F.col("size").cast("long"), 32) + F.col("own") + F.col("at")).alias("place"),
        F.coalesce(F.get("prefix", F.col("at") - 1), F.lit(0)).alias("before"),
    ).join(long, "word", "left")
    block = F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int")
    others = F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = named.withColumn("block", F.coalesce(block, F.lit(0))).withColumn("other", F.explode(others))
    side = F.when(F.col("block") == F.col("other"), 0).when(F.col("block") < F.col("other"), 1).otherwise(2)
    name = F.xxhash64("word", F.least("block", "other"), F.greatest("block", "other"))
    return dealt.select(name.bitwiseAND(F.lit(-4)).bitwiseOR(side.cast("long")).alias("meeting"), "set_key", "place", "before", "even", "odd")


def _by_list(rows: DataFrame) -> DataFrame:
    return rows.repartition(F.shiftright("meeting", 2)).sortWithinPartitions("meeting")


def repeated_lines(docs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """For each row of ``docs``: row (all its columns), n_lines, n_removed, n_links and kept_text.

    A line goes if an earlier line has a Jaccard similarity of ``percent`` or
    more to it; documents are ordered by doc_id, and case is ignored for A-Z.
    n_links counts the different lines that are similar to lines which occur
    first in this document.  Lines without words stay.  Null texts have no
    lines and stay null.  Rows that repeat both doc_id and text are one
    document and get the same answer.
    """
    keyed = docs.select(F.struct("*").alias("row"), row_key("doc_id", "text").alias("row_key"))
    named = docs.select(row_key("doc_id", "text").alias("row_key"), F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    grades = _word_grades(docs)
    lines = named.mapInArrow(_describe(grades, percent), _LINE)
    first = F.min(F.struct("doc_id", "row_key", "line")).alias("first")
    sets = saved(lines.groupBy("set_key", "size", "even", "odd").agg(first, F.min("own").alias("own"), F.min("often").alias("often"), F.min("prefix").alias("prefix")), "line-sets")
    met = saved(_by_list(_prefix_lists(sets)).mapInArrow(_with_partners(percent), "meeting long, set_key long, place long"), "line-meetings")
    # A document lists its own lines only, so no list is longer than the document.
    chosen = sets.join(met.select("set_key").distinct(), "set_key").groupBy("first.row_key").agg(F.collect_list(F.struct("set_key", "first.line")).alias("chosen"))
    # Both joins with the documents use the same shuffle of whole rows.
    words = keyed.join(chosen, "row_key").select("row", "row_key", "chosen")
    words = words.mapInArrow(_chosen_sets(grades), "set_key long, doc_id long, row_key long, line int, words array<long>")
    links = _by_list(met.join(words.dropDuplicates(["set_key"]), "set_key")).mapInArrow(_links_in_lists(percent), "row_key long, line int, links long, late boolean")
    new = sets.select("first.row_key", "first.line", F.lit(0).cast("long").alias("links"), F.lit(None).cast("boolean").alias("late"))
    found = new.union(links).groupBy("row_key").agg(
        F.sum("links").alias("n_links"),
        F.collect_list(F.when(F.col("late").isNull(), F.col("line"))).alias("new"),
        F.collect_list(F.when(F.col("late"), F.col("line"))).alias("late"),
    )
    found = found.select("row_key", "n_links", F.array_except("new", "late").alias("stay"))
    split = F.split(F.col("row.text"), "\n", -1)
    empty = F.array_compact(F.transform("lines", lambda line, i: F.when(F.btrim(line, F.lit(WHITE_SPACE.decode())) == "", i)))
    stay = F.array_sort(F.concat(empty, F.coalesce("stay", F.array().cast("array<int>"))))
    kept = F.transform("stay", lambda i: F.get("lines", i))
    return (
        keyed.join(found, "row_key", "left")
        .select("row", "n_links", "stay", split.alias("lines"))
        .select("row", "n_links", "lines", stay.alias("stay"))
        .select("row", "n_links", "lines", kept.alias("kept"))
        .select(
            "row",
            F.coalesce(F.size("lines"), F.lit(0)).alias("n_lines"),
            F.coalesce(F.size("lines") - F.size("kept"), F.lit(0)).alias("n_removed"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.array_join("kept", "\n").alias("kept_text"),
        )
    )
