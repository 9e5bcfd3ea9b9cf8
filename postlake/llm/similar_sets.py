"""Group documents whose word shingles are similar, by PartEnum signatures.

Two sets of similar size that reach the threshold differ in few elements.  The domain of
shingles is cut into groups of parts, so many that in some group the sets differ in fewer
parts than it has.  Every choice of that many parts of a group, by its hashed content, is a
signature; the sets share the one whose parts are equal.  This holds for sets of any size.
Sizes fall into overlapping bands, so that both sets of a pair lie in one band and sign alike.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.llm.common import saved
from postlake.llm.rolling import mix, word_hashes
from postlake.operators.components import components
from postlake.operators.narrow import cleared, narrowed
from postlake.session import ship_package

#: Largest size of each band over that of the band before.
GROWTH = 1.3
BLOCK = 256
#: Documents whose signatures are packed together.
AT_ONCE = 1000
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles of ``size`` words; of all words if there are fewer."""
    words = word_hashes(text or "")
    width = min(size, len(words))
    if not width:
        return words
    runs = mix(words[: len(words) - width + 1] + np.uint64(width))
    for i in range(1, width):
        runs = mix(runs * _A + words[i : len(words) - width + 1 + i])
    return np.unique(runs)


def difference(total: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Elements in which two sets of ``total`` elements together may differ at most."""
    return total - 2 * -(-percent * total // (100 + percent))


class Scheme:
    """How sets that differ in at most ``most`` elements are signed.

    A group of ``parts`` parts of which ``chosen`` are signed together stands ``parts - chosen``
    differences.  ``spare`` groups more than needed are equal enough, see ``Signer.sign``.
    """

    def __init__(self, most: int):
        self.spare = 0
        if most < 5:  # small sets: few wide parts, or many would be empty
            self.groups, parts, chosen = 1, most + 3, 3
        elif most < 16:
            self.groups, parts, chosen = most // 3 + 1, 5, 3
        else:
            self.spare = 2 + most // 16
            self.groups, parts, chosen = most // 2 + 1 + self.spare, 3, 2
        self.choices = np.array(list(combinations(range(parts), chosen)))
        self.parts = self.groups * parts
        self.borders = np.array([(i << 64) // self.parts for i in range(1, self.parts)], np.uint64)
        self.labels = mix(np.arange(self.groups * len(self.choices), dtype=np.uint64) + np.uint64(most << 32))

    def of_choices(self, values: np.ndarray) -> np.ndarray:
        """Sums of one value a part over each choice of parts: a row for each group."""
        return values.reshape(self.groups, -1)[:, self.choices].sum(axis=2, dtype=values.dtype)


class Signer:
    def __init__(self, percent: int):
        self.percent, self.lows, self.highs, self.schemes = percent, [1], [1], {}
        while self.highs[-1] < 1 << 40:
            self.lows.append(-(-percent * (self.highs[-1] + 1) // 100))
            self.highs.append(max(self.highs[-1] + 1, int(self.highs[-1] * GROWTH)))

    def most(self, band: int) -> int:
        """Elements in which similar sets of a band differ at most."""
        total = 2 * self.highs[band]
        return max(difference(total, self.percent), difference(total - 1, self.percent))

    def sign(self, shingles: np.ndarray) -> np.ndarray:
        """The signatures of a set."""
        size, found = len(shingles), []
        sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(shingles ^ _B))])
        bands = range(int(np.searchsorted(self.highs, size)), int(np.searchsorted(self.lows, size, side="right")))
        for most in {self.most(band) for band in bands} - {0}:  # at 0 only equal sets are similar
            scheme = self.schemes.get(most) or self.schemes.setdefault(most, Scheme(most))
            at = np.concatenate([[0], np.searchsorted(shingles, scheme.borders), [size]])
            filled = scheme.of_choices(np.diff(at)) > 0
            # Similar sets share a signature in more than ``spare`` groups.  If no more groups than
            # that have empty choices, a filled one is shared, and the empty ones need no signature.
            if (~filled.all(axis=1)).sum() > scheme.spare:
                filled[:] = True
            content = scheme.of_choices(sums[at[1:]] - sums[at[:-1]]).ravel()
            found.append(mix(content ^ scheme.labels)[filled.ravel()])
        return np.concatenate(found) if found else np.zeros(0, np.uint64)


def parities(shingles: np.ndarray) -> bytes:
    """For each of one to two buckets a shingle: whether it holds an odd number of them.

    A document takes its parities along to every signature it shares, so they are kept short.
    """
    bits = 64 << max(0, int(len(shingles) - 1).bit_length() - 6)
    odd = np.bincount((mix(shingles ^ _A) & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def folded(parity: bytes, size: int) -> np.ndarray:
    """Parities of fewer buckets: the upper half's are added to the lower half's."""
    words = np.frombuffer(parity, np.uint64)
    while len(words) * 8 > size:
        words = words[: len(words) // 2] ^ words[len(words) // 2 :]
    return words


def _features(size: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for read in batches:
            for at in range(0, read.num_rows, 500):
                part, out = read.slice(at, 500), []
                for text in part.column(1):
                    shingles = shingle_set(text.as_py(), size)
                    if len(shingles):
                        digest = hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()
                        out.append((len(shingles), digest, parities(shingles)))
                    else:
                        out.append((0, None, None))
                kinds = [pa.int64(), pa.binary(), pa.binary()]
                columns = [pa.array(column, kind) for column, kind in zip(zip(*out), kinds)]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], ["doc_id", "n_shingles", "set_id", "parity"])

    return rows


def packed(signatures: np.ndarray, nodes: np.ndarray) -> Iterator[tuple[int, bytes, bytes]]:
    """Signatures and their documents by bucket, which is the first 12 of the 44 bits that are kept.

    The ids' first bytes come first, then their second bytes and so on: most of these are equal
    and take no room when compressed.
    """
    order = np.argsort(signatures)
    signatures, nodes = signatures[order] >> np.uint64(20), nodes[order]
    buckets = (signatures >> np.uint64(32)).astype(np.int64)
    starts = np.flatnonzero(np.diff(buckets, prepend=-1)).tolist()
    rests = signatures.astype(np.uint32)
    for start, end in zip(starts, [*starts[1:], len(nodes)]):
        ids = nodes[start:end].view(np.uint8).reshape(-1, 8)
        yield int(buckets[start]), rests[start:end].tobytes(), ids.T.tobytes()


def shared_in(bucket: int, rests: list[bytes], ids: list[bytes]) -> tuple[np.ndarray, ...]:
    """Signatures of a bucket that several documents have: signature, their number, the smallest id and each id.

    Of two documents only the second is listed.
    """
    rest = np.frombuffer(b"".join(rests), np.uint32)
    node = np.concatenate([np.frombuffer(part, np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel() for part in ids])
    order = np.lexsort((node, rest))
    rest, node = rest[order], node[order]
    new = np.append(True, (rest[1:] != rest[:-1]) | (node[1:] != node[:-1]))
    rest, node = rest[new], node[new]
    starts = np.flatnonzero(np.append(True, rest[1:] != rest[:-1]))
    n = np.diff(np.append(starts, len(rest)))
    n, first = np.repeat(n, n), np.repeat(node[starts], n)
    keep = (n > 2) | (n == 2) & (node != first)
    return (bucket << 32) + rest[keep].astype(np.int64), n[keep], first[keep], node[keep]


def _shared_signatures(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Signatures that several documents have, a row for each: signature, n, first (the smallest id) and node.

    Most signatures occur once.  They are shuffled once, packed to few bytes, and never written down.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signer = Signer(percent)
        for read in batches:
            for at in range(0, read.num_rows, AT_ONCE):
                part = read.slice(at, AT_ONCE)
                signed = [signer.sign(shingle_set(text.as_py(), size)) for text in part.column(1)]
                nodes = np.repeat(part.column(0).to_numpy(), [len(s) for s in signed])
                if len(nodes):
                    columns = zip(*packed(np.concatenate(signed), nodes))
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["bucket", "rests", "ids"])

    def find(key: tuple, group: pa.Table) -> pa.Table:
        columns = shared_in(key[0].as_py(), group.column("rests").to_pylist(), group.column("ids").to_pylist())
        return pa.Table.from_arrays([pa.array(c) for c in columns], ["signature", "n", "first", "node"])

    signed = texts.select("doc_id", "text").mapInArrow(sign, "bucket long, rests binary, ids binary")
    return signed.groupBy("bucket").applyInArrow(find, "signature long, n long, first long, node long")


def _may_link(percent: int):
    """Keep pairs whose parities differ no more than their sets may: parities never differ in more buckets."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for read in batches:
            a, b, n_a, n_b, x, y = (c.to_pylist() for c in read.columns)
            keep = []
            for n, m, p, q in zip(n_a, n_b, x, y):
                size = min(len(p), len(q))
                keep.append(int(np.bitwise_count(folded(p, size) ^ folded(q, size)).sum()) <= difference(n + m, percent))
            yield pa.RecordBatch.from_arrays([read.column(0), read.column(1)], ["a", "b"]).filter(pa.array(keep))

    return rows


def _across(percent: int):
    """Pairs of two blocks of one signature that are in different components and may link.

    Members as Python objects take many times the room of their columns, so only one row's are held.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for left, right in (pair for read in batches for pair in zip(*read.columns)):
            blocks = [(side.values, side.values.field("parity").to_pylist()) for side in (left, right)]
            size = min(len(parity) for _, parities in blocks for parity in parities)
            sides = []
            for members, parities in blocks:
                columns = [members.field(k).to_numpy() for k in ("node", "component", "n_shingles")]
                sides.append((*columns, np.stack([folded(parity, size) for parity in parities])))
            (a, group_a, n_a, x), (b, group_b, n_b, y) = sides
            pairs = []
            for i in range(len(a)):
                near = np.bitwise_count(x[i] ^ y).sum(axis=1) <= difference(n_a[i] + n_b, percent)
                near &= group_b != group_a[i]
                pairs.append(np.stack([np.full(near.sum(), a[i]), b[near]]))
            low, high = np.sort(np.concatenate(pairs, axis=1), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(low), pa.array(high)], ["a", "b"])

    return rows


def _differing(members: DataFrame) -> DataFrame:
    """Signatures whose documents are in several components, one for each set of documents.

    Similar documents share many signatures; comparing them once is enough.
    """
    documents = [F.bit_xor(F.xxhash64("node", F.lit(seed))).alias(f"documents_{seed}") for seed in (0, 1)]
    groups = members.groupBy("signature").agg(F.min("component").alias("least"), F.max("component").alias("most"), F.count("*").alias("size"), *documents)
    return groups.where("least < most").groupBy("size", "documents_0", "documents_1").agg(F.min("signature").alias("signature")).select("signature")


def _linked(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose shingle sets reach the threshold, by their texts."""
    pairs = saved(pairs.distinct(), "candidate-pairs")
    # Spark sends the ids to all tasks only if they are few; else it sorts both sides.
    ids = saved(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "candidates")
    texts = saved(texts.join(ids, "node", "left_semi"), "candidate-texts")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, left = None, None
        for read in batches:
            keep = []
            for a, first, second in zip(read.column(0).to_pylist(), read.column(2), read.column(3)):
                if a != last:
                    last, left = a, shingle_set(first.as_py(), size)
                right = shingle_set(second.as_py(), size)
                both = len(np.intersect1d(left, right, assume_unique=True))
                keep.append(100 * both >= percent * (len(left) + len(right) - both))
            yield pa.RecordBatch.from_arrays([read.column(0), read.column(1)], ["a", "b"]).filter(pa.array(keep))

    first, second = (texts.select(F.col("node").alias(key), F.col("text").alias(f"{key}_text")) for key in "ab")
    return saved(pairs.join(second, "b").join(first, "a").select("a", "b", "a_text", "b_text").mapInArrow(rows, "a long, b long"), "links")


def similar_groups(docs: DataFrame, size: int = 4, percent: int = 85) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id, the smallest doc_id reachable by links.

    Two documents link when their sets of ``size``-word shingles have a Jaccard similarity
    of ``percent`` / 100 or more.  Equal sets are grouped first.  Of the sets that share a
    signature, each is compared with the smallest id; what that leaves in different groups
    is then compared in blocks.  Documents without words, or null, have no shingles and
    no links; rows without a doc_id have no links; repeated rows are reported once each.
    """
    ship_package(docs.sparkSession)
    docs = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
    kinds = "doc_id long, n_shingles long, set_id binary, parity binary"
    features = saved(docs.mapInArrow(_features(size), kinds), "shingle-sets")
    sets = features.where("set_id is not null and doc_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("node"))
    sets = saved(sets, "equal-sets")
    # One document of each set signs.  Most are known by a bit map of the copies; only the rest are joined,
    # since a join of all would shuffle every text.
    copies = features.select("set_id", "doc_id").join(sets, "set_id").where("doc_id != node").select("doc_id")
    copies = saved(copies, "copies")
    rest = saved(narrowed(sets.select(F.col("node").alias("doc_id")), "doc_id", copies, "doc_id"), "unclear-ids")
    known = docs.where("doc_id is not null")
    nodes = cleared(known, "doc_id", copies, "doc_id").unionByName(
        narrowed(known, "doc_id", rest, "doc_id").join(rest, "doc_id", "left_semi").select(*known.columns)
    )
    shared = saved(_shared_signatures(nodes, size, percent), "shared-signatures")
    parity = features.select(F.col("doc_id").alias("node"), "n_shingles", "parity")
    texts = docs.withColumnRenamed("doc_id", "node")

    stars = shared.where("node != first").select(F.col("first").alias("a"), F.col("node").alias("b")).distinct()
    side = lambda key: parity.select(F.col("node").alias(key), F.col("n_shingles").alias(f"n_{key}"), F.col("parity").alias(f"{key}_parity"))
    stars = stars.join(side("b"), "b").join(side("a"), "a").select("a", "b", "n_a", "n_b", "a_parity", "b_parity")
    links = _linked(stars.mapInArrow(_may_link(percent), "a long, b long"), texts, size, percent)

    known = components(links).withColumnRenamed("id", "node")
    members = shared.where("n > 2").join(known, "node", "left").select("signature", "n", "node", F.coalesce("component", "node").alias("component"))
    members = members.join(_differing(members), "signature").join(parity, "node")
    block = F.pmod(F.xxhash64("node"), F.ceil(F.col("n") / BLOCK)).alias("block")
    blocks = members.groupBy("signature", "n", block).agg(F.collect_list(F.struct("node", "component", "n_shingles", "parity")).alias("left"))
    blocks = saved(blocks, "signature-blocks")
    other = blocks.where(f"n > {BLOCK}").select("signature", F.col("block").alias("other"), F.col("left").alias("right"))
    pairs = blocks.select("left", F.col("left").alias("right")).unionByName(
        blocks.where(f"n > {BLOCK}").join(other, "signature").where("block < other").select("left", "right")
    )
    more = _linked(pairs.mapInArrow(_across(percent), "a long, b long"), texts, size, percent)

    known = components(links.unionByName(more)).withColumnRenamed("id", "node")
    groups = sets.join(known, "node", "left").select("set_id", F.coalesce("component", "node").alias("component"))
    return features.join(groups, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id")
    )
