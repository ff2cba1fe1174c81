"""Removing repeated lines, exact or with up to a tenth of their words inserted, deleted or replaced.

Lines are hashed word by word, with sums that also give the hash of a line
without any one of its words.

Lines of up to LONG words may differ in one word. They are found by their
deletion neighbourhoods: each line emits itself without each of its words as
hashed keys, and lines with equal keys are joined. Two lines that lack the same
place and are otherwise equal differ in that word alone, so a key's earliest line
stands for all of them and no pairs within a group are formed.

Longer lines may differ in more words, and have far too many such variants. But
some run of words between two edits is always left as it was. Of every run of
that length the word group with the smallest hash is an anchor, the same one in
both lines wherever the run stands. Lines with a common anchor are compared by
length and by counts of their words, 64 bytes a line, from the earliest on and only
until enough of them pass; those are tried until a near copy is found.

Texts are fetched only for pairs whose edit distance is to be verified.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridiron.llm.bitmaps import bitmap, bits_for, rows_with
from gridiron.llm.storage import store
from gridiron.sources.tables import read_table

#: Lines with fewer words are only matched exactly: one word is a quarter of them or more.
MIN_NEAR_WORDS = 5
#: From this many words on, two lines may differ in more than one.
LONG = 20
#: Words in an anchor.
GRAM = 4
#: With more edits allowed than this, words are counted before edits are tried.
COUNTED = 12
#: Lines with a common anchor that are compared at a time.
TILE = 5000
#: Candidates of a line that are verified in the first round; each later round takes so many times more, or still more of few lines.
TRIED, MORE = 2, 16
#: Rows that are sent to all tasks rather than shuffled with what they are joined with, at most.
FEW = 20_000
#: Characters of text hashed at once, and pairs of lines compared at once.
BLOCK, PAIRS = 1 << 19, 1 << 18

_ODD_SPACES = [c for c in map(chr, range(128, 0x3001)) if c.isspace()]
_IS_SPACE = np.isin(np.arange(256), [*range(9, 14), *range(28, 33)])
_FACTOR = 0x9E3779B97F4A7C15
#: The lowest 0 to 8 bytes of a number.
_BYTES = np.array([(1 << 8 * i) - 1 for i in range(9)], np.uint64)


def line_words(line: str) -> list[str]:
    """What lines are compared by: their words in lower case."""
    return line.lower().split()


def allowed_edits(n: int) -> int:
    """Word edits between near copies of which the shorter has ``n`` words."""
    return max(1, n // 10)


def within_edits(a: list, b: list, most: int) -> bool:
    """Whether ``a`` becomes ``b`` by at most ``most`` inserted, deleted or replaced words."""
    n, m = len(a), len(b)
    if abs(n - m) > most:
        return False
    reached = {0: 0}  # how much of a is done, by how much further b is
    for edits in range(most + 1):
        for shift, i in reached.items():
            while i < n and i + shift < m and a[i] == b[i + shift]:
                i += 1
            reached[shift] = i
        if reached.get(m - n) == n:
            return True
        step = defaultdict(int)
        for shift, i in reached.items():
            for to, at in ((shift, i + 1), (shift + 1, i), (shift - 1, i + 1)):
                if at <= n and at + to <= m and abs(m - n - to) < most - edits:
                    step[to] = max(step[to], at)
        reached = step
    return False


def near_copies(a: list[str], b: list[str]) -> bool:
    """Whether two lines are within the edits that their length allows."""
    shorter = min(len(a), len(b))
    most = allowed_edits(shorter)
    if shorter < MIN_NEAR_WORDS:
        return False
    # An edit makes up for one word that only one of the lines has, or for one of each. Few edits are tried faster than counted.
    if most > COUNTED and max((Counter(a) - Counter(b)).total(), (Counter(b) - Counter(a)).total()) > most:
        return False
    return within_edits(a, b, most)


# --- hashing --------------------------------------------------------------


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ values >> np.uint64(32)


def _weighed(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``values`` times a factor for their place after the nearest of ``starts``, so that a sum tells their order."""
    powers = np.cumprod(np.full(int(sizes.max(initial=0)), _FACTOR, np.uint64))
    return values * powers[np.arange(len(values), dtype=np.int32) - np.repeat(starts.astype(np.int32), sizes)]


def _word_hashes(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A hash of each word of ``data``, read eight bytes at a time."""
    eights = np.ndarray(len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,))
    values = _mixed(eights[starts] & _BYTES[np.minimum(sizes, 8)]) + sizes.astype(np.uint64)
    more = np.flatnonzero(sizes > 8)
    if len(more):
        begins, sizes = starts[more] + 8, sizes[more] - 8
        parts = (sizes + 7) >> 3
        first = np.cumsum(parts) - parts
        done = 8 * (np.arange(int(parts.sum())) - np.repeat(first, parts))
        rest = eights[np.repeat(begins, parts) + done] & _BYTES[np.minimum(np.repeat(sizes, parts) - done, 8)]
        values[more] += np.add.reduceat(_weighed(_mixed(rest), first, parts), first) * np.uint64(_FACTOR)
    return _mixed(values)


class Lines:
    """Hashed lines with words of some texts: for each its text, number, first word and number of words."""

    def __init__(self, texts: list[str]):
        joined = "".join(t + "\n" for t in texts).lower()
        for space in () if joined.isascii() else _ODD_SPACES:
            joined = joined.replace(space, " ")
        data = np.frombuffer(joined.encode(), np.uint8)
        turns = np.flatnonzero(np.diff(_IS_SPACE[data], prepend=True))  # words begin and end here in turn
        starts, ends = turns[::2], turns[1::2]
        in_text = np.array([t.count("\n") + 1 for t in texts], np.int64)
        edges = np.searchsorted(starts, np.flatnonzero(data == 10))
        n = np.diff(edges, prepend=0)
        full = n > 0
        self.text = np.repeat(np.arange(len(texts)), in_text)[full]
        self.number = (np.arange(len(n)) - np.repeat(np.cumsum(in_text) - in_text, in_text))[full]
        self.start, self.n, self.words = (edges - n)[full], n[full], np.empty(0, np.uint64)
        if len(starts):
            self.words = _word_hashes(data, starts, ends - starts)

    def hashes(self, salt: int = 0) -> np.ndarray:
        words = _mixed(self.words + np.uint64(salt)) if salt else self.words
        return np.add.reduceat(_weighed(words, self.start, self.n), self.start) if len(words) else words

    def chosen(self, which: np.ndarray) -> Lines:
        """The lines that ``which`` marks."""
        out = object.__new__(Lines)
        out.text, out.number, out.n = self.text[which], self.number[which], self.n[which]
        out.words, out.start = self.words[np.repeat(which, self.n)], np.cumsum(out.n) - out.n
        return out

    def different(self) -> Lines:
        """Each different line once, where it stands first."""
        which = np.zeros(len(self.n), bool)
        which[np.unique(self.hashes(), return_index=True)[1]] = True
        return self.chosen(which)

    def counts(self) -> np.ndarray:
        """Words by class in eight numbers for each line.

        The first four hold counts of 128 classes modulo 4, the last four those
        of 32 classes up to 255, which tell lines that repeat one word apart.
        """
        classes = np.repeat(np.arange(len(self.n)), self.n) * 128 + (self.words >> np.uint64(57)).astype(np.int64)
        table = np.bincount(classes, minlength=128 * len(self.n)).reshape(-1, 4, 32)
        fours = ((table & 3) << np.arange(0, 8, 2)[:, None]).sum(axis=1)
        return np.hstack([fours, np.minimum(table.sum(axis=1), 255)]).astype(np.uint8).view(np.uint64)

    def without_each_word(self) -> np.ndarray:
        """For each word, the hash of its line without it."""
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_weighed(self.words, self.start, self.n))])
        at = np.arange(len(self.words))
        before = sums[at] - np.repeat(sums[self.start], self.n)
        behind = np.repeat(sums[self.start + self.n], self.n) - sums[at + 1]
        return before + behind * np.uint64(pow(_FACTOR, -1, 1 << 64))

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """(line, anchor) of lines from LONG words on; near copies share at least one."""
        grams = np.zeros(len(self.words), np.uint64)
        for i in range(GRAM):
            grams = grams * np.uint64(_FACTOR) + np.roll(self.words, -i)
        grams = _mixed(grams) >> np.uint64(16)  # wide enough: a chance match costs a comparison, no more
        sizes, kind = np.unique(self.n, return_inverse=True)
        widths = np.array([_window(int(n)) for n in sizes])[kind]
        own, place = np.repeat(widths, self.n), np.arange(len(self.words)) - np.repeat(self.start, self.n)
        smallest, found = grams.copy(), grams.copy()
        for width in range(2, int(widths.max(initial=0)) + 1):
            np.minimum(smallest[: 1 - width], grams[width - 1 :], out=smallest[: 1 - width])
            np.copyto(found, smallest, where=own == width)
        fits = place <= np.repeat(self.n, self.n) - GRAM - own + 1
        new = fits & ((place == 0) | (found != np.roll(found, 1)))
        return np.repeat(np.arange(len(self.n)), self.n)[new], found[new].view(np.int64)


@cache
def _window(n: int) -> int:
    """How many neighbouring word groups of a line of ``n`` words are sure to stand unchanged in any near copy."""
    shorter = [m for m in range(max(LONG, n * 10 // 11 - 1), n + 1) if m + allowed_edits(m) >= n]
    return min(-(-(m - allowed_edits(m)) // (allowed_edits(m) + 1)) for m in shorter) - GRAM + 1


def _each_line(docs: DataFrame, schema: str, make: Callable[[Lines, np.ndarray], tuple]) -> DataFrame:
    """A table of places (``doc_id``, ``line``) and what ``make`` finds there: given lines and the ids of their texts, it returns lines, indices of them and further columns."""
    names = [f.split()[0] for f in schema.split(", ")]

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            order = np.argsort(batch["doc_id"], kind="stable")  # of equal lines in a block, the earliest speaks for all
            ids, column, texts, size = batch["doc_id"].to_numpy()[order], batch["text"], [], 0
            for i, at in enumerate(order.tolist(), 1):
                texts.append(column[at].as_py())
                size += len(texts[-1])
                if size >= BLOCK or i == len(batch):
                    lines, of, *columns = make(Lines(texts), ids[i - len(texts) : i])
                    places = [ids[i - len(texts) : i][lines.text[of]], lines.number[of].astype(np.int32)]
                    yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in [*places, *columns]], names)
                    texts, size = [], 0

    known = docs.where("doc_id is not null and text is not null")
    return known.select(F.col("doc_id").cast("long"), "text").mapInArrow(each, schema)


def _all(lines: Lines, ids: np.ndarray) -> tuple:
    keys = [lines.hashes(salt).view(np.int64) for salt in (0, 1)]
    short = (lines.n >= MIN_NEAR_WORDS) & (lines.n <= LONG)
    edges = np.concatenate([[0], np.cumsum(np.where(short, lines.n, 0))]).astype(np.int32)
    variants = pa.ListArray.from_arrays(pa.array(edges), pa.array(lines.chosen(short).without_each_word().view(np.int64)))
    long = lines.n >= LONG
    edges = np.concatenate([[0], np.cumsum(np.where(long, 8, 0))]).astype(np.int32)
    counts = pa.ListArray.from_arrays(pa.array(edges), pa.array(lines.chosen(long).counts().view(np.int64).ravel()))
    return lines, np.arange(len(lines.n)), *keys, lines.n.astype(np.int32), counts, variants


def _anchors_of(distinct: DataFrame) -> Callable[[Lines, np.ndarray], tuple]:
    """Finds the anchors of long lines at the places of ``distinct``, and of few others."""
    size = bits_for(distinct.count(), 8)
    mixed = F.col("key").bitwiseXOR(F.col("first.doc_id")).bitwiseXOR(F.shiftleft(F.col("first.line").cast("long"), 12))
    found = bitmap(distinct.select(mixed.bitwiseAND(F.lit(size - 1)).alias("place")), size)

    def anchors(lines: Lines, ids: np.ndarray) -> tuple:
        lines = lines.chosen(lines.n >= LONG).different()
        at = (lines.hashes().view(np.int64) ^ ids[lines.text] ^ lines.number << 12) & (size - 1)
        lines = lines.chosen((found[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool))
        return lines, *lines.anchors()

    return anchors


# --- near copies ----------------------------------------------------------


def _short_pairs(distinct: DataFrame) -> DataFrame:
    """(``own``, ``other``): lines with an earlier one that lacks a word, has one more or another one in its place."""
    gaps = distinct.select(F.col("first").alias("own"), F.posexplode("variants").alias("gap", "variant"))
    # Nearly all variants occur once, so they are counted before any places are shuffled.
    several = store(gaps.groupBy("variant").count().where("count > 1").select("variant"), "line-variants")
    earliest = rows_with(gaps, several, "variant").groupBy("variant", "gap").agg(F.min("own").alias("other"), F.count("*").alias("n"))
    earliest = store(earliest.where("n > 1").drop("n"), "line-variants")
    shorter = distinct.where(F.col("n").between(MIN_NEAR_WORDS, LONG - 1)).select(F.col("key").alias("variant"), F.col("first").alias("other"))
    gaps = rows_with(gaps, earliest.select("variant").union(shorter.select("variant")), "variant")
    replaced = gaps.join(earliest, ["variant", "gap"]).select("own", "other")
    pairs = replaced.union(gaps.join(shorter, "variant").select("own", "other")).where("own != other")
    return pairs.select(F.greatest("own", "other").alias("own"), F.least("own", "other").alias("other")).distinct()


def _shared_anchors(docs: DataFrame, distinct: DataFrame) -> DataFrame:
    """(``doc_id``, ``line``, ``anchor``, ``tiles``): different long lines with an anchor that another one shares."""
    several, distinct = F.count("*").over(Window.partitionBy("anchor")), distinct.where(F.col("n") >= LONG)
    shared = _each_line(docs, "doc_id bigint, line int, anchor bigint", _anchors_of(distinct)).withColumn("n", several).where("n > 1")
    return store(shared.select("doc_id", "line", "anchor", F.ceil(F.col("n") / TILE).alias("tiles")), "line-anchors")


def _differ_modulo(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """By how much counts modulo 4 differ in sum, each by two at most."""
    bits, ones = a[:, :4] ^ b[:, :4], np.uint64(0x5555555555555555)
    return (np.bitwise_count(bits & ones) + 2 * np.bitwise_count(bits >> np.uint64(1) & ~bits & ones)).sum(axis=1, dtype=np.int32)


def _differ_in_all(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """By how much counts up to 255 differ in sum."""
    a, b = (np.ascontiguousarray(x[:, 4:]).view(np.uint8) for x in (a, b))
    return (np.maximum(a, b) - np.minimum(a, b)).sum(axis=1, dtype=np.int32)


def likely_pairs(group: np.ndarray, n: np.ndarray, counts: np.ndarray, asked: np.ndarray, enough: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of an ``asked`` row and one before it with equal ``group`` that may be within the allowed edits.

    Rows lie by group. Of each asked row the first ``enough`` pairs are among
    those returned, and it is compared no further than that takes. An edit
    changes two of the counts by one at most.
    """
    # Lengths of near copies are in the same class or in neighbouring ones.
    kind = (np.log(n) / np.log(1.11)).astype(np.int64) + 1
    kind += group * (int(kind.max(initial=0)) + 2)
    order = np.argsort(kind, kind="stable")
    places = kind[order] * len(n) + order
    own = np.tile(np.flatnonzero(asked), 3)
    near = kind[own] + np.repeat([-1, 0, 1], len(own) // 3)
    at, end = np.searchsorted(places, near * len(n)), np.searchsorted(places, near * len(n) + own)
    found, width = [np.empty((2, 0), np.int64)], 16
    while True:
        own, at, end = (x[at < end] for x in (own, at, end))
        if not len(own):
            return tuple(np.concatenate(found, axis=1))
        fits = np.zeros(len(own), np.int64)
        step = max(1, PAIRS // width)
        for i in range(0, len(own), step):
            sizes = np.minimum(end[i : i + step] - at[i : i + step], width)
            of = np.repeat(np.arange(i, i + len(sizes)), sizes)
            other = order[np.arange(len(of)) + np.repeat(at[i : i + step] - np.cumsum(sizes) + sizes, sizes)]
            most = np.minimum(n[own[of]], n[other]) // 10
            passed = np.abs(n[own[of]] - n[other]) <= most
            for differ in (_differ_modulo, _differ_in_all):
                of, other, most = of[passed], other[passed], most[passed]
                passed = differ(counts[own[of]], counts[other]) <= 2 * most
            of, other = of[passed], other[passed]
            found.append(np.stack([own[of], other]))
            fits += np.bincount(of, minlength=len(own))
        at = np.where(fits < enough, at + width, end)
        width = min(2 * width, PAIRS)


def _long_pairs(shared: DataFrame, distinct: DataFrame, tried: int) -> DataFrame:
    """(``own``, ``other``, ``cut``): for each ``asked`` line and anchor the ``tried`` earliest lines that may be near copies, and whether there were more.

    Lines with a very common anchor are dealt out to tiles, and each two tiles meet in one cell.
    """

    def pairs(table: pa.Table) -> pa.RecordBatch:
        doc, line = table["doc_id"].to_numpy(), table["line"].to_numpy()
        keys = np.stack([table[c].to_numpy() for c in ("anchor", "a", "b")])
        group = np.cumsum(np.any(np.diff(keys, axis=1, prepend=keys[:, :1]) != 0, axis=0))
        counts = table["counts"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(-1, 8)
        own, other = likely_pairs(group, table["n"].to_numpy(), counts, table["asked"].to_numpy(), tried + 1)
        order = np.lexsort((other, own))
        own, other = own[order], other[order]
        rank, more = np.arange(len(own)) - np.searchsorted(own, own), np.searchsorted(own, own, "right") - np.arange(len(own)) > 1
        own, other, cut = (x[rank < tried] for x in (own, other, more & (rank == tried - 1)))
        of = lambda at: pa.StructArray.from_arrays([pa.array(doc[at]), pa.array(line[at])], ["doc_id", "line"])
        return pa.RecordBatch.from_arrays([of(own), of(other), pa.array(cut)], ["own", "other", "cut"])

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            held = pa.concat_tables([held, pa.Table.from_batches([batch])]) if held else pa.Table.from_batches([batch])
            anchors = held["anchor"].to_numpy()
            done = int(np.flatnonzero(np.diff(anchors, prepend=anchors[:1]))[-1:].sum())  # the last anchor may go on
            if done:
                yield pairs(held.slice(0, done))
                held = held.slice(done)
        if held:
            yield pairs(held)

    place = "struct<doc_id:bigint,line:int>"
    own, tile = F.pmod(F.xxhash64("doc_id", "line"), "tiles"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1))
    members = shared.join(distinct.where(F.col("n") >= LONG).select("first.*", "n", "counts"), ["doc_id", "line"])
    members = members.select("doc_id", "line", "n", "counts", "asked", "anchor", own.alias("own"), tile.alias("tile"))
    cells = members.withColumns({"a": F.least("own", "tile"), "b": F.greatest("own", "tile")}).drop("own", "tile")
    dealt = cells.repartition("anchor", "a", "b").sortWithinPartitions("anchor", "a", "b", "doc_id", "line")
    found = dealt.mapInArrow(each, f"own {place}, other {place}, cut boolean")
    return found.groupBy("own", "other").agg(F.max("cut").alias("cut"))


def _verified(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The ``pairs`` of places whose lines are within the allowed edits."""

    def fetch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, numbers, found = [], [], []
            for doc_id, text, wanted in zip(batch["doc_id"].to_pylist(), batch["text"], batch["lines"].to_pylist()):
                lines = text.as_py().split("\n")
                wanted = [i for i in wanted if i < len(lines)]
                ids += [doc_id] * len(wanted)
                numbers += wanted
                found += [" ".join(line_words(lines[i])) for i in wanted]
            columns = [pa.array(ids, pa.int64()), pa.array(numbers, pa.int32()), pa.array(found, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "line", "words"])

    @F.pandas_udf("boolean")
    def near(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([near_copies(x.split(), y.split()) for x, y in zip(a, b)], dtype=bool)

    wanted = pairs.select(F.explode(F.array("own", "other")).alias("at")).select("at.*").groupBy("doc_id").agg(F.collect_set("line").alias("lines"))
    wanted = store(wanted, "wanted-lines")
    texts = rows_with(docs.select(F.col("doc_id").cast("long"), "text").where("text is not null"), wanted, "doc_id")
    words = store(texts.join(wanted, "doc_id").mapInArrow(fetch, "doc_id bigint, line int, words string"), "line-texts")
    at = F.struct("doc_id", "line")
    words = words.dropDuplicates(["doc_id", "line"])
    of_own, of_other = words.select(at.alias("own"), F.col("words").alias("a")), words.select(at.alias("other"), F.col("words").alias("b"))
    return store(pairs.select("own", "other").join(of_own, "own").join(of_other, "other").where(near("a", "b")).select("own", "other"), "near-lines")


def _sent_if_few(rows: DataFrame) -> DataFrame:
    """Stored ``rows``, marked to be sent to all tasks if they are few, so that what they are joined with stays where it is."""
    return F.broadcast(rows) if rows.count() <= FEW else rows


def _still_open(shared: DataFrame, distinct: DataFrame, left: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``shared`` with an anchor of a line that is ``left``, which are ``asked``, and little more of ``distinct`` than their lines."""
    asked = shared.drop("asked").join(_sent_if_few(left).withColumn("asked", F.lit(True)), ["doc_id", "line"], "left").fillna(False, "asked")
    opened = store(asked.where("asked").select("anchor").distinct(), "open-anchors")
    shared = store(asked.join(_sent_if_few(opened), "anchor", "left_semi"), "line-anchors")
    return shared, rows_with(distinct, shared.select(F.struct("doc_id", "line").alias("first")).distinct(), "first")


def _near(docs: DataFrame, distinct: DataFrame) -> DataFrame:
    """(``first``, ``near``): the earliest near copy of each different line, if one comes before it."""
    first = F.col("own").alias("first")
    shared, tried, found = _shared_anchors(docs, distinct).withColumn("asked", F.lit(True)), TRIED, []
    likely = _long_pairs(shared, distinct, tried).unionByName(_short_pairs(distinct).withColumn("cut", F.lit(False)))
    while True:
        likely = store(likely, "likely-lines")
        found.append(_verified(docs, likely).groupBy(first).agg(F.min("other").alias("near")))
        # Where candidates were cut off, a near copy may follow before the one that was found.
        cut = likely.where("cut").groupBy(first).agg(F.min("other").alias("upto"))
        left = cut.join(found[-1], "first", "left").where("near is null or near > upto").select("first.*")
        left = store(left, "lines-left")
        if not (lines := left.count()):
            break
        tried = max(tried * MORE, 2 * PAIRS // lines)
        shared, distinct = _still_open(shared, distinct, left)
        likely = _long_pairs(shared, distinct, tried)
    merged = found[0]
    for more in found[1:]:
        merged = merged.union(more)
    return merged.groupBy("first").agg(F.min("near").alias("near"))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Lines of ``docs`` (``doc_id``, ``text``) that an earlier line repeats; other columns are ignored.

    One row per such line: ``doc_id``, ``line`` (from 0) and ``first``, the
    place (``doc_id``, ``line``) of the earliest line that is equal or, from
    MIN_NEAR_WORDS words, within one word edit for each ten words of the shorter
    line, at least one. Lines are ordered by document id and place. Blank lines
    and documents without an id or text are left alone; long texts are read
    whole. Rows that repeat an id count as one document with the lines of all,
    and lines at the same place of it do not repeat each other. An empty table
    gives no rows.
    """
    lines = store(_each_line(docs, "doc_id bigint, line int, key bigint, check bigint, n int, counts array<bigint>, variants array<bigint>", _all), "lines")
    place = F.struct("doc_id", "line")
    summary = [F.min(place).alias("first"), *[F.first(c).alias(c) for c in ("n", "counts", "variants")]]
    distinct = store(lines.groupBy("key", "check").agg(*summary), "distinct-lines")
    earliest = distinct.join(_near(docs, distinct), "first", "left").select("key", "check", F.least("first", "near").alias("first"))
    return lines.join(earliest, ["key", "check"]).where(F.col("first") < place).select("doc_id", "line", "first")


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and ``n_removed``, how many those were.

    All rows and other columns stay. A document whose lines all occur earlier
    is left with an empty text. A repeated row or id is treated as one document.
    """
    removed = repeated_lines(docs).groupBy("doc_id").agg(F.collect_set("line").alias("_removed"))
    kept = F.expr("array_join(filter(split(text, '\\n', -1), (x, i) -> not array_contains(_removed, i)), '\\n')")
    columns = [c for c in docs.columns if c != "n_removed"]
    return docs.select(columns).join(removed, "doc_id", "left").select(
        *[F.when(F.col("_removed").isNull(), F.col("text")).otherwise(kept).alias("text") if c == "text" else c for c in columns],
        F.coalesce(F.size("_removed"), F.lit(0)).alias("n_removed"),
    )


def run_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of the documents that an earlier line repeats, and which one that is."""
    return repeated_lines(read_table(spark, tables_dir, "documents"))
