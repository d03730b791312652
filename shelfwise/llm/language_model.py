"""A class-based bigram language model, trained on and applied to whole texts.

P(word | word before) is the probability of the word's class after the other class,
times that of the word within its class.  Words met OFTEN times or more are classed one
by one, and rarer and unknown ones by their ending, so every word has a class.  Classes
come from exchange clustering: each word moves to the class that raises the likelihood
of the class bigrams most.  The most frequent words and the endings go first, one at a
time; then all words move in parallel rounds.

A round needs only how often each class stands beside a word.  Tasks count that from the
texts, as they hold the classes of a bounded number of the most frequent words; others
count as neighbours by their ending.  So what a round moves is one short row per task and
word, never a table of word pairs, and words too rare to be classed share a row.  Counts and classes of the words that tasks do not hold
reach the texts by a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.shared import fold, saved, saved_table
from shelfwise.llm.text_arrays import FOLDED, hash_spans, mixed, small_slices, text_bytes

NAMED_WORDS, ENDINGS, CLASSES = 256, 256, 32
#: Words met less often than this are classed by their ending.
OFTEN = 5
ROUNDS = 3
#: Words whose counts and classes the tasks hold.
HEAD_WORDS = 300_000
#: Bits of the filter by which tasks tell words met OFTEN times from rarer ones.
OFTEN_BITS = 26
ADDED = 0.1
END = np.uint64(0x9E3779B97F4A7C15)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all tokens, their endings' numbers, and each text's first token.

    Every text has an end token after its words, whose ending is number ENDINGS."""
    raw, at = text_bytes(texts)
    words, firsts, _, ends = hash_spans(raw, at)
    codes = FOLDED[raw[np.maximum(ends[:, None] - np.arange(1, 4), 0)]] if len(ends) else \
        np.zeros((0, 3), np.uint64)
    endings = (mixed(codes[:, 0] + 3 * codes[:, 1] + 7 * codes[:, 2]) % np.uint64(ENDINGS)).astype(np.int32)
    places = firsts[1:]
    return (np.insert(words, places, END), np.insert(endings, places, ENDINGS),
            firsts + np.arange(len(firsts)))


def count_words(docs: DataFrame) -> DataFrame:
    """(word, ending, n) of all tokens."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in small_slices(whole, "text", 32 << 20):
                words, endings, _ = tokens(batch.column("text"))
                found, at, n = np.unique(words, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)), pa.array(endings[at]), pa.array(n)],
                    ["word", "ending", "n"])

    return (docs.select("text").mapInArrow(count, "word long, ending int, n long")
            .groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n")))


def lookup(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where values stand in sorted keys, and whether they do."""
    if not len(keys):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
    return at, keys[at] == values


def members(words: np.ndarray, endings: np.ndarray, named: np.ndarray) -> np.ndarray:
    """The number that stands for each token in clustering: its word's or its ending's."""
    at, known = lookup(named, words)
    return np.where(known, at, NAMED_WORDS + endings)


def count_pairs(docs: DataFrame, named: np.ndarray) -> np.ndarray:
    """How often each member follows each; a text begins after an end token."""
    size = NAMED_WORDS + ENDINGS + 1
    shared = docs.sparkSession.sparkContext.broadcast(named)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size, np.int64)
        for whole in batches:
            for batch in small_slices(whole, "text", 8 << 20):
                words, endings, _ = tokens(batch.column("text"))
                own = members(words, endings, shared.value)
                before = np.append(members(np.array([END]), np.array([ENDINGS]), shared.value), own[:-1])
                total += np.bincount(before * size + own, minlength=size * size)
        pairs = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(total[pairs])], ["pair", "n"])

    rows = (docs.select("text").mapInArrow(count, "pair long, n long").groupBy("pair")
            .agg(F.sum("n").alias("n")).toArrow())
    pairs = np.zeros(size * size)
    pairs[rows.column("pair").to_numpy()] = rows.column("n").to_numpy()
    return pairs.reshape(size, size)


def exchange(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = 12) -> np.ndarray:
    """The class of every member; the last member (the end) keeps a class of its own."""
    def info(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    size = len(pairs)
    order = np.argsort(-pairs.sum(0), kind="stable")
    home = np.empty(size, np.int64)
    home[order] = np.arange(size) % (classes - 1)
    home[-1] = classes - 1
    table = np.zeros((classes, classes))
    np.add.at(table, (home[:, None], home[None, :]), pairs)
    for _ in range(sweeps):
        moved = False
        for w in order:
            if w == size - 1 or not pairs[w].any():
                continue
            to, fro, own = pairs[w].copy(), pairs[:, w].copy(), pairs[w, w]
            to[w] = fro[w] = 0
            out = np.bincount(home, to, classes)
            into = np.bincount(home, fro, classes)
            old = home[w]
            table[old] -= out
            table[:, old] -= into
            table[old, old] -= own
            each = np.arange(classes)
            gain = (info(table + out) - info(table)).sum(1) + (info(table + into[:, None]) - info(table)).sum(0)
            self_count = table[each, each]
            gain += (info(self_count + out + into + own) - info(self_count + out)
                     - info(self_count + into) + info(self_count))
            for totals, added in ((table.sum(1), out.sum() + own), (table.sum(0), into.sum() + own)):
                gain -= info(totals + added) - info(totals)
            gain[-1] = -np.inf
            new = int(np.argmax(gain))
            if gain[new] <= gain[old] + 1e-6:
                new = old
            table[new] += out
            table[:, new] += into
            table[new, new] += own
            home[w] = new
            moved |= new != old
        if not moved:
            break
    return home


def often_met(counts: DataFrame) -> np.ndarray:
    """A bit for every end of a hash, packed: whether a word with it is met OFTEN times."""
    spot = F.col("word").bitwiseAND((1 << OFTEN_BITS) - 1)
    rows = (counts.where(F.col("n") >= OFTEN).groupBy(F.shiftright(spot, 3).alias("byte"))
            .agg(F.bit_or(F.expr("shiftleft(1, cast(word & 7 AS int))")).alias("bits")).toArrow())
    bits = np.zeros(1 << OFTEN_BITS - 3, np.uint8)
    bits[rows.column("byte").to_numpy()] = rows.column("bits").to_numpy()
    return bits


def neighbour_classes(docs: DataFrame, classes: Broadcast, often: Broadcast) -> DataFrame:
    """Per task and word its present class, and how often (``times``) each class follows it
    (``slots`` from 0) and precedes it (from CLASSES), stored.

    ``classes`` holds sorted words, their classes, and the classes of endings.  Words that are
    not ``often_met`` are counted together by class, as rows without a word.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in small_slices(whole, "text", 16 << 20):
                words, endings, _ = tokens(batch.column("text"))
                known, homes, ending_homes = classes.value
                row, held = lookup(known, words)
                home = np.where(held, homes[row] if len(homes) else 0, ending_homes[endings]).astype(np.int64)
                # rows: the words that tasks hold, one for each class, then the other words
                ends = words & np.uint64((1 << OFTEN_BITS) - 1)
                met = often.value[ends >> np.uint64(3)] >> (ends & np.uint64(7)).astype(np.uint8) & 1
                row = np.where(held, row, len(known) + home)
                apart = np.flatnonzero(~held & (met == 1))
                found = np.unique(words[apart])
                place = np.searchsorted(found, words[apart])
                row[apart] = len(known) + CLASSES + place
                found_homes = np.zeros(len(found), np.int64)
                found_homes[place] = home[apart]
                # every text ends with an end token, which therefore also comes before the first
                cells = np.concatenate([row * 2 * CLASSES + np.roll(home, -1),
                                        row * 2 * CLASSES + CLASSES + np.roll(home, 1)])
                cells, times = np.unique(cells, return_counts=True)
                rows = cells // (2 * CLASSES)
                starts = np.flatnonzero(np.diff(rows, prepend=-1))
                rows, starts = rows[starts], pa.array(np.append(starts, len(cells)), pa.int32())
                whole = np.concatenate([known, np.zeros(CLASSES, np.uint64), found])[rows].view(np.int64)
                no_word = (rows >= len(known)) & (rows < len(known) + CLASSES)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(whole, mask=no_word),
                     pa.array(np.concatenate([homes, np.arange(CLASSES), found_homes])[rows], pa.int32()),
                     pa.ListArray.from_arrays(starts, pa.array(cells % (2 * CLASSES), pa.int8())),
                     pa.ListArray.from_arrays(starts, pa.array(times, pa.int32()))],
                    ["word", "home", "slots", "times"])

    return saved_table(docs.select("text").mapInArrow(
        count, "word long, home int, slots array<tinyint>, times array<int>"))


def token_classes(words: np.ndarray, endings: np.ndarray, known: np.ndarray, homes: np.ndarray,
                  ending_homes: np.ndarray) -> np.ndarray:
    """The class of each token: its word's if tasks hold it, or its ending's."""
    at, found = lookup(known, words)
    return np.where(found, homes[at] if len(homes) else 0, ending_homes[endings]).astype(np.int64)


def dense_counts(batch: pa.RecordBatch) -> np.ndarray:
    """One row of 2 * CLASSES counts for every row of ``neighbour_classes``."""
    slots, times = batch.column("slots"), batch.column("times")
    dense = np.zeros((batch.num_rows, 2 * CLASSES))
    rows = np.repeat(np.arange(batch.num_rows), np.diff(slots.offsets.to_numpy()))
    dense[rows, slots.flatten().to_numpy()] = times.flatten().to_numpy()
    return dense


def summed_pairs(found: DataFrame, count: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """How often each class follows each, from tables that ``count`` makes of the batches."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((CLASSES, CLASSES))
        for batch in batches:
            table += count(batch)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(CLASSES * CLASSES)), pa.array(table.ravel().astype(np.int64))], ["pair", "n"])

    table = np.zeros(CLASSES * CLASSES)
    for r in found.mapInArrow(add, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect():
        table[r["pair"]] = r["n"]
    return table.reshape(CLASSES, CLASSES)


def followers(batch: pa.RecordBatch) -> np.ndarray:
    """How often each class follows the words of each class."""
    table = np.zeros((CLASSES, CLASSES))
    np.add.at(table, batch.column("home").to_numpy(), dense_counts(batch)[:, :CLASSES])
    return table


def best_classes(near: np.ndarray, home: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The likeliest class of members, given how often each class follows and precedes them.

    A member's own counts are left out of its present class, so it does not hold itself there."""
    after, before = near[:, :CLASSES], near[:, CLASSES:]

    def fit(rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rows, columns = np.maximum(rows, 0) + ADDED, np.maximum(columns, 0) + ADDED
        return (np.log(rows / rows.sum(-1, keepdims=True)),
                np.log(columns / columns.sum(-1, keepdims=True)))

    follow, lead = fit(table, table.T)
    score = after @ follow.T + before @ lead.T
    follow, lead = fit(table[home] - after, table.T[home] - before)
    score[np.arange(len(home)), home] = (after * follow + before * lead).sum(1)
    score[:, -1] = -np.inf
    return np.where(home == CLASSES - 1, home, score.argmax(1))


def exchanged(profiles: DataFrame, table: np.ndarray) -> DataFrame:
    """(word, n, home): the likeliest class of every word met OFTEN times, stored."""
    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def placed(words: np.ndarray, homes: np.ndarray, near: np.ndarray) -> pa.RecordBatch:
            n = near[:, :CLASSES].sum(1).astype(np.int64)
            often = n >= OFTEN
            new = best_classes(near[often], homes[often], table)
            return pa.RecordBatch.from_arrays(
                [pa.array(words[often]), pa.array(n[often]), pa.array(new, pa.int32())], ["word", "n", "home"])

        left = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, 2 * CLASSES))
        for batch in batches:  # sorted by word; the last one may go on in the next batch
            new = batch.column("word").to_numpy(), batch.column("home").to_numpy(), dense_counts(batch)
            words, homes, near = (np.concatenate(pair) for pair in zip(left, new, strict=True))
            if not len(words):
                continue
            starts = np.flatnonzero(np.append(True, words[1:] != words[:-1]))
            words, homes, near = words[starts], homes[starts], np.add.reduceat(near, starts)
            yield placed(words[:-1], homes[:-1], near[:-1])
            left = words[-1:], homes[-1:], near[-1:]
        yield placed(*left)

    words = profiles.where(F.col("word") != int(END.view(np.int64)))
    return saved_table(words.repartition("word").sortWithinPartitions("word")
                       .mapInArrow(move, "word long, n long, home int"))


def least_count(counts: DataFrame) -> int:
    """The count from which words number at most HEAD_WORDS."""
    size = F.floor(32 * F.log2("n"))  # up to 32 each count is by itself
    least, held = None, 0
    for r in sorted(counts.groupBy(size.alias("size")).agg(F.count("*").alias("v"), F.min("n").alias("n"))
                    .collect(), key=lambda r: -r["size"]):
        held += r["v"]
        if held > HEAD_WORDS:
            break
        least = r["n"]
    return 1 << 62 if least is None else least


def score_texts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, held_out, n_tokens, n_known, train_tokens, and the log10
    probabilities base_score (unigrams) and score (the class model).

    Documents in fold 0 of ten by key are held out of training.  Null texts are empty.
    An unknown word has the share of one more word in its class.
    """
    docs = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    in_training = F.coalesce(fold("id", 10) != 0, F.lit(True))
    train = docs.where(in_training)
    counts = saved(count_words(train))
    total = counts.agg(F.sum("n").alias("n"), F.count("*").alias("v")).first()
    n_all, v_all = total["n"] or 0, total["v"]
    least = least_count(counts)
    head = counts.where(F.col("n") >= least).toArrow().sort_by("word")
    word, n_head = (head.column(c).to_numpy() for c in ("word", "n"))
    by_hash = np.argsort(word.view(np.uint64))
    head_words, head_counts = word.view(np.uint64)[by_hash], n_head[by_hash]
    named = np.sort(head_words[np.argsort(-head_counts, kind="stable")[:NAMED_WORDS]])
    pairs = count_pairs(train, named)
    seeds = exchange(pairs)
    context = docs.sparkSession.sparkContext
    ending_homes = np.append(seeds[NAMED_WORDS:-1], CLASSES - 1)
    head_homes = ending_homes[head.column("ending").to_numpy()[by_hash]]
    at, first = lookup(head_words, named)
    head_homes[at[first]] = seeds[:len(named)][first]
    head_homes[head_words == END] = CLASSES - 1
    often = context.broadcast(often_met(counts))
    for _ in range(ROUNDS):
        profiles = neighbour_classes(train, context.broadcast((head_words, head_homes, ending_homes)), often)
        homes = exchanged(profiles, summed_pairs(profiles, followers))
        new = homes.where(F.col("n") >= least).toArrow()
        at, _ = lookup(head_words, new.column("word").to_numpy().view(np.uint64))
        head_homes[at] = new.column("home").to_numpy()
    endings = docs.sparkSession.createDataFrame(
        [(i, int(h)) for i, h in enumerate(ending_homes)], "ending int, by_ending int")
    classed = saved(counts.join(F.broadcast(endings), "ending").join(homes.drop("n"), "word", "left")
                    .select("word", "n", F.coalesce("home", "by_ending").alias("home")))
    # tokens and distinct words of every class
    sizes = np.zeros((2, CLASSES))
    for r in classed.groupBy("home").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():
        sizes[:, r["home"]] = r["n"], r["v"]
    room = np.log10(sizes[0] + ADDED * (sizes[1] + 1))
    model = context.broadcast((head_words, np.log10(head_counts + ADDED), head_homes, ending_homes))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head_words, logs, head_homes, ending_homes = model.value
        for whole in batches:
            for batch in small_slices(whole, "text", 4 << 20):
                words, endings, firsts = tokens(batch.column("text"))
                at, known = lookup(head_words, words)
                home = token_classes(words, endings, head_words, head_homes, ending_homes)
                own = np.where(known, logs[at] if len(logs) else 0.0, np.log10(ADDED))
                sums = [np.add.reduceat(x, firsts[:-1]) if len(words) else np.zeros(0)
                        for x in (own, known.astype(np.int64))]
                rest = pa.array(np.append(0, np.cumsum(~known))[firsts].astype(np.int32))
                spot = np.arange(len(words)) - np.repeat(firsts[:-1], np.diff(firsts))
                memory = home.astype(np.uint8).tobytes()
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array(np.diff(firsts)), *map(pa.array, sums),
                     pa.array([memory[a:b] for a, b in zip(firsts[:-1], firsts[1:])], pa.binary()),
                     *(pa.ListArray.from_arrays(rest, pa.array(x[~known])) for x in (words.view(np.int64), spot))],
                    ["id", "n_tokens", "logs", "n_known", "homes", "rare", "spots"])

    def correct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Give the words that tasks do not hold their own classes."""
        for batch in batches:
            whole = []
            for homes, found in zip(batch.column("homes"), batch.column("found")):
                own = np.frombuffer(homes.as_py(), np.uint8).copy()
                if found.is_valid:
                    spots, better = (x.to_numpy() for x in found.values.flatten())
                    own[spots] = better
                whole.append(own.tobytes())
            kept = [c for c in batch.schema.names if c not in ("homes", "found")]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), pa.array(whole, pa.binary())],
                                             [*kept, "homes"])

    def text_pairs(batch: pa.RecordBatch) -> np.ndarray:
        own = np.frombuffer(b"".join(batch.column("homes").to_pylist()), np.uint8).astype(np.int64)
        return np.bincount(np.roll(own, 1) * CLASSES + own, minlength=CLASSES ** 2).reshape(CLASSES, CLASSES)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shape = []
            for homes in batch.column("homes"):
                own = np.frombuffer(homes.as_py(), np.uint8)
                shape.append(float((follows[np.append(CLASSES - 1, own[:-1]), own] - room[own]).sum()))
            kept = [c for c in batch.schema.names if c != "homes"]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), pa.array(shape, pa.float64())],
                                             [*kept, "shape"])

    kind = docs.schema["id"].dataType.simpleString()
    placed = saved_table(docs.mapInArrow(
        place, f"id {kind}, n_tokens long, logs double, n_known long, homes binary, "
               "rare array<long>, spots array<long>").withColumn("row", F.monotonically_increasing_id()))
    rare = placed.select("row", F.explode(F.arrays_zip("rare", "spots")).alias("r")).select(
        "row", F.col("r.rare").alias("word"), F.col("r.spots").alias("spot"))
    found = (rare.join(classed.where(F.col("n") < least), "word").groupBy("row")
             .agg(F.sum(F.log10(F.col("n") + ADDED) - F.log10(F.lit(ADDED))).alias("more"),
                  F.count("*").alias("met"), F.collect_list(F.struct("spot", "home")).alias("found")))
    columns = f"id {kind}, n_tokens long, logs double, n_known long, more double, met long"
    whole = saved_table(placed.drop("rare", "spots").join(found, "row", "left").select(
        "id", "n_tokens", "logs", "n_known", "more", "met", "homes", "found")
        .mapInArrow(correct, f"{columns}, homes binary"))
    follows = summed_pairs(whole.where(in_training).select("homes"), text_pairs) + ADDED
    follows = np.log10(follows / follows.sum(1, keepdims=True))
    scored = whole.mapInArrow(score, f"{columns}, shape double")
    logs = F.col("logs") + F.coalesce("more", F.lit(0.0))
    unit = float(np.log10(n_all + ADDED * (v_all + 1)))
    return scored.select(
        F.col("id").alias(key), F.coalesce(fold("id", 10) == 0, F.lit(False)).alias("held_out"),
        "n_tokens", (F.col("n_known") + F.coalesce("met", F.lit(0))).alias("n_known"),
        F.lit(n_all).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * unit).alias("base_score"), (logs + F.col("shape")).alias("score"))
