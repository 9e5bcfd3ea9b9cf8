"""A trigram language model in memory-mapped levels, and the scores it gives to documents.

The first level holds the words, sorted by hash, with their counts; a word's place is its
number.  The second holds, word by word, the numbers of the words that follow it, with
their probabilities in 256 steps; a pair's place is its number.  The third holds in the
same way, pair by pair, the words that follow it.  Elias-Fano coded pointers say where each
context's followers start, so a follower is found by a successor search among those of its
context.  All levels are cut into shards that tasks write and map from the shared folder,
so no process ever holds the model.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.llm.rolling import word_hashes
from postlake.session import new_work_dir, ship_package

#: The word that closes every text.
END = np.array([0x5EED], np.int64)
#: Bytes of text that a task looks at together.
CHUNK = 6_000_000
#: Counts that a task gathers before it sums them by key.
WAITING = 2_000_000
LOWEST = -12.0  # log10 of the smallest probability step
STEPS = 255
SHARES = 10.0 ** (LOWEST * (1 - np.arange(STEPS + 1) / STEPS))


class EliasFano:
    """A rising sequence: eight low bits of each value as they are, the rest in unary."""

    def __init__(self, low: np.ndarray, bits: np.ndarray, ones: np.ndarray):
        self.low, self.bits, self.ones = low, bits, ones

    @staticmethod
    def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        at = (values >> 8) + np.arange(len(values))
        unary = np.zeros((int(at[-1]) // 64 + 1) * 64, np.uint8)
        unary[at] = 1
        bits = np.packbits(unary, bitorder="little").view(np.uint64)
        return (values & 255).astype(np.uint8), bits, np.cumsum(np.bitwise_count(bits), dtype=np.uint64) - np.bitwise_count(bits)

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self.ones, index, side="right") - 1
        left, bits, place = index - self.ones[word].astype(np.int64), self.bits[word], np.zeros(len(index), np.int64)
        for width in (32, 16, 8, 4, 2, 1):  # the place of the one that has ``left`` others before it
            lower = np.bitwise_count(bits & np.uint64((1 << width) - 1)).astype(np.int64)
            up = left >= lower
            left, place = left - np.where(up, lower, 0), place + np.where(up, width, 0)
            bits = np.where(up, bits >> np.uint64(width), bits)
        return ((word * 64 + place - index) << 8) + self.low[index]


def _write(folder: str, name: str, **arrays: np.ndarray) -> None:
    """Write arrays to a folder in one step; a task that runs again replaces nothing."""
    aside = os.path.join(folder, f"writing-{uuid.uuid4().hex}")
    os.makedirs(aside)
    for key, values in arrays.items():
        np.save(os.path.join(aside, f"{key}.npy"), values)
    if not os.path.exists(os.path.join(folder, name)):
        os.rename(aside, os.path.join(folder, name))


class Shards:
    """Memory-mapped shards of one level: the first key of each, its folder, and the number of its first entry."""

    def __init__(self, folder: str, shards: list[tuple[int, str, int]]):
        self.folder, self.shards, self.firsts = folder, shards, np.array([s[0] for s in shards], np.int64)
        self.open: dict[str, dict[str, np.ndarray]] = {}

    def arrays(self, name: str) -> dict[str, np.ndarray]:
        if name not in self.open:
            path = os.path.join(self.folder, name)
            self.open[name] = {file[:-4]: np.asarray(np.load(os.path.join(path, file), mmap_mode="r")) for file in os.listdir(path)}
        return self.open[name]

    def parts(self, keys: np.ndarray) -> Iterator[tuple[slice, dict[str, np.ndarray], int, int]]:
        """For sorted keys: the slice of them that falls in each shard, with the shard."""
        cuts = np.r_[np.searchsorted(keys, self.firsts), len(keys)]
        for (first, name, start), a, b in zip(self.shards, cuts, cuts[1:]):
            if a < b:
                yield slice(a, b), self.arrays(name), first, start


def find_words(level: Shards, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers (-1 if unknown) and counts of words, by sorted hashes."""
    number, count = np.full(len(hashes), -1), np.zeros(len(hashes), np.int64)
    for part, arrays, _, start in level.parts(hashes):
        at = np.minimum(np.searchsorted(arrays["words"], hashes[part]), len(arrays["words"]) - 1)
        known = arrays["words"][at] == hashes[part]
        number[part], count[part] = np.where(known, at + start, -1), np.where(known, arrays["counts"][at], 0)
    return number, count


def find_followers(level: Shards, context: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For contexts and words, sorted by both: numbers of the entries (-1 if unknown), the words' discounted shares, and what their contexts leave over."""
    entry, share, left = np.full(len(context), -1), np.zeros(len(context)), np.ones(len(context))
    for part, arrays, first, start in level.parts(context):
        at = np.arange(part.start, part.stop)[context[part] - first < len(arrays["left"])]
        own, word = context[at] - first, number[at]
        left[at] = arrays["left"][own]
        pointers, followers = EliasFano(*(arrays[key] for key in ("low", "bits", "ones"))), arrays["followers"]
        new = np.r_[True, own[1:] != own[:-1]][: len(own)]  # each context's pointers are read once
        which = np.cumsum(new) - 1
        low, high = pointers[own[new]][which], pointers[own[new] + 1][which]
        ends, todo = high.copy(), np.flatnonzero(low < high)
        while len(todo):  # successor search among each context's followers
            middle = (low[todo] + high[todo]) // 2
            less = followers[middle] < word[todo]
            low[todo], high[todo] = np.where(less, middle + 1, low[todo]), np.where(less, high[todo], middle)
            todo = todo[low[todo] < high[todo]]
        inside = np.flatnonzero(low < ends)
        hit = inside[followers[low[inside]] == word[inside]]
        entry[at[hit]], share[at[hit]] = low[hit] + start, share_of(arrays["steps"][low[hit]])
    return entry, share, left


def share_of(step: np.ndarray) -> np.ndarray:
    """The probability that a step stands for."""
    return SHARES[step]


def step_of(share: np.ndarray) -> np.ndarray:
    """The highest step that is not above a probability."""
    return np.clip(np.floor((1 - np.log10(share) / LOWEST) * STEPS), 0, STEPS).astype(np.uint8)


def write_shard(folder: str, arrays: dict[str, np.ndarray]) -> str:
    """Write a shard to a folder of its own, so that a task that runs again harms no other's; its name."""
    name = uuid.uuid4().hex
    os.makedirs(os.path.join(folder, name))
    for key, values in arrays.items():
        np.save(os.path.join(folder, name, f"{key}.npy"), values)
    return name


def packed(values: np.ndarray) -> bytes:
    """Whole numbers with all their first bytes first, then all second ones: the empty bytes stand together and compress well."""
    return values.astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(data: pa.Scalar) -> np.ndarray:
    return np.frombuffer(data.as_buffer(), np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel()


def summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, sorted, with the sums of their counts."""
    key, n = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(key, kind="stable")
    key = key[order]
    starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    return key[starts], np.add.reduceat(n[order], starts)


def write_level(texts: DataFrame, keys_of, bounds: list[int], build, folder: str) -> tuple[list[tuple[int, str, int]], int, int]:
    """Count the keys of all texts, and write a shard for each range of keys.

    ``keys_of`` gives the keys of texts chunk by chunk; ``bounds`` are the first keys of the
    ranges.  Each chunk's counts travel as one row for each range, so that no row is moved
    for a single key.  Returns the shards in order, and the numbers of distinct and of all keys.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in keys_of(batches):
            keys, counts = np.unique(found, return_counts=True)
            cuts = np.r_[np.searchsorted(keys, np.array(bounds, np.int64)), len(keys)]
            rows = [(i, packed(np.diff(keys[a:b], prepend=0)), packed(counts[a:b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], ["part", "steps", "counts"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, waiting, merged = [], [], 0, 0
        for batch in batches:
            for steps, n in zip(batch.column(0), batch.column(1)):
                keys.append(np.cumsum(unpacked(steps)))
                counts.append(unpacked(n))
                waiting += len(keys[-1])
                if waiting > max(merged, WAITING):  # memory stays within a few times the distinct keys
                    keys, counts = ([column] for column in summed(keys, counts))
                    waiting, merged = 0, len(keys[0])
        if keys:
            key, n = summed(keys, counts)
            first, arrays = build(key, n)
            yield pa.RecordBatch.from_pylist([{"first": int(first), "name": write_shard(folder, arrays), "entries": len(key), "total": int(n.sum())}])

    ranges = texts.mapInArrow(count, "part long, steps binary, counts binary").selectExpr("cast(part as int) part", "steps", "counts")
    ranges = ranges.repartitionById(len(bounds), F.col("part")).select("steps", "counts")
    shards, start, everything = [], 0, 0
    # One small row for each shard; rows of tasks that were lost or run twice aren't among them.
    for first, name, entries, total in sorted(map(tuple, ranges.mapInArrow(write, "first long, name string, entries long, total long").collect())):
        shards.append((first, name, start))
        start, everything = start + entries, everything + total
    return shards, start, everything


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Documents in chunks: their ids, all their words with the end of each text, and where the texts start."""
    ids, words, size = [], [], 0
    for read in batches:
        for doc_id, text in zip(read.column(0).to_pylist(), read.column(1)):
            text = text.as_py() or ""
            ids.append(doc_id)
            words += word_hashes(text).view(np.int64), END
            size += len(text)
            if size >= CHUNK:
                yield ids, np.concatenate(words), _starts(words)
                ids, words, size = [], [], 0
    if ids:
        yield ids, np.concatenate(words), _starts(words)


def _starts(words: list[np.ndarray]) -> np.ndarray:
    return np.r_[0, np.cumsum([len(part) for part in words])[1:-1:2]].astype(np.int64)


def numbered(level: Shards, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Numbers of the tokens' contexts and of the tokens, and the tokens' counts; an end comes before a first word."""
    distinct, which = np.unique(tokens, return_inverse=True)
    number, count = (found[which] for found in find_words(level, distinct))
    return np.r_[find_words(level, END)[0], number[:-1]], number, count


def followed(levels: list[Shards], word_bits: int, context: np.ndarray, number: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The tokens' contexts (-1 if unknown), shares and what the contexts leave over, level by level.

    A token's context in the next level is the entry of the token before it; the first
    word of a text has none there.
    """
    for level in levels:
        order = np.argsort((context << word_bits) | (number & ((1 << word_bits) - 1)))
        order = order[np.searchsorted(context[order], 0) :]  # unknown contexts leave everything to the shorter ones
        entry, share, left = np.full(len(number), -1), np.zeros(len(number)), np.ones(len(number))
        entry[order], share[order], left[order] = find_followers(level, context[order], number[order])
        context = np.r_[-1, entry[:-1]]
        context[starts] = -1
        yield context, share, left


def score_texts(docs: DataFrame, training: DataFrame, discount: float = 0.75) -> DataFrame:
    """Scores of all ``docs`` by a model of the ``training`` documents, which may be among them.

    Per document: doc_id, n_tokens (words and one end), n_known (tokens seen in training),
    train_tokens, base_score (by word counts alone) and score, both log10 probabilities of
    the whole text.  A word's probability after the two words before it is its discounted share
    there; what the discounts leave over is spread by the probabilities after one word, and
    what is left over there by the base probabilities.  All sequences count, those seen once
    too.  Null and empty texts are their end alone; without training
    documents every word is unknown; repeated rows are scored once each.  Tasks map files
    from the shared folder, so it must be mounted as a file system.
    """
    ship_package(docs.sparkSession)
    folder = new_work_dir(docs.sparkSession, "language-model")
    if "://" in folder and not folder.startswith("file:"):
        raise ValueError("the language model needs a shared folder that is mounted as a file system")
    folder = "/" + folder.removeprefix("file:").lstrip("/")
    docs, training = (df.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text") for df in (docs, training))

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def all_words(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for _, tokens, _ in chunks(batches):
            yield tokens

    hashes = [(i << 64) // parts - (1 << 63) for i in range(parts)]
    first_level, n_words, n_tokens = write_level(training, all_words, hashes, lambda keys, counts: (keys[0], {"words": keys, "counts": counts}), folder)
    word_bits = max(n_words.bit_length(), 1)  # of a word's number; the rest of a key is its context's

    def sequences(shards: list[list]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]]:
        def keys_of(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
            words, *levels = (Shards(folder, level) for level in shards)
            for _, tokens, starts in chunks(batches):
                context, number, _ = numbered(words, tokens)
                for longer, _, _ in followed(levels, word_bits, context, number, starts):
                    context = longer
                yield ((context << word_bits) | number)[context >= 0]

        return keys_of

    def followers(keys: np.ndarray, counts: np.ndarray) -> tuple[int, dict[str, np.ndarray]]:
        context = keys >> word_bits
        first, own = context[0], np.arange(context[0], context[-1] + 1)
        totals = np.bincount(context - first, counts)
        steps = step_of((counts - discount) / totals[context - first])
        left = 1 - np.bincount(context - first, share_of(steps), len(own))
        low, bits, ones = EliasFano.encode(np.searchsorted(context, np.r_[own, own[-1] + 1]))
        return first, {"followers": (keys & ((1 << word_bits) - 1)).astype(np.uint32), "steps": steps, "left": left.astype(np.float32), "low": low, "bits": bits, "ones": ones}

    levels, contexts = [first_level], n_words
    for _ in ("pairs", "triples"):
        bounds = [i * contexts // parts << word_bits for i in range(parts)]
        level, contexts, _ = write_level(training, sequences(list(levels)), bounds, followers, folder)
        levels.append(level)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, *longer = (Shards(folder, level) for level in levels)
        for ids, tokens, starts in chunks(batches):
            context, number, count = numbered(words, tokens)
            base = (count + 0.1) / (n_tokens + 0.1 * (n_words + 1))
            chance = base
            for _, share, left in followed(longer, word_bits, context, number, starts):
                chance = share + left * chance
            sums = [np.add.reduceat(x, starts) for x in ((count > 0).astype(np.int64), np.log10(base), np.log10(chance))]
            lengths = np.diff(np.r_[starts, len(tokens)])
            columns = [pa.array(ids, pa.int64()), *map(pa.array, (lengths, sums[0], np.full(len(ids), n_tokens), *sums[1:]))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return docs.mapInArrow(score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
