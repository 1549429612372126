"""Which tokens of two tokenizers cover the same text, and which pairs go together most.

Both tokenizers cut the same bytes, so their tokens are two sorted lists of ends. These
lists are merged along merge paths: binary searches on diagonals divide the merging into
pieces of equal work, however long single texts are. Each piece finds its overlapping
tokens by itself; an end that both tokenizers share and a border splits is put together
afterwards. Shared ends close a group of tokens that cover the same bytes.
"""

from __future__ import annotations

import functools
import hashlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .bpe import SPLIT_PATTERN, read_ranks
from .shards import kept_table, one_list, unpacked
from .text_batches import columns_except, quoted, slices
from .tokenizer_files import RankEncoder

#: Ends that one piece of a merge covers.
PIECE_ENDS = 1 << 16
#: Text bytes encoded at once, and those of the documents whose token pairs are counted together; a longer text comes alone.
ENCODED_BYTES, SHARD_BYTES = 2 << 20, 16 << 20


def diagonal_cuts(a: np.ndarray, b: np.ndarray, work: int = PIECE_ENDS) -> tuple[np.ndarray, np.ndarray]:
    """Where to cut two sorted lists so that each pair of pieces holds ``work`` values and merges by itself.

    Of equal values, those of ``a`` come first.
    """
    diagonal = np.append(np.arange(0, len(a) + len(b), work), len(a) + len(b))
    low, high = np.maximum(diagonal - len(b), 0), np.minimum(diagonal, len(a))
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        first = a[middle] <= b[diagonal[open_] - 1 - middle]
        low[open_[first]] = middle[first] + 1
        high[open_[~first]] = middle[~first]
    return low, diagonal - low


def overlaps(a: np.ndarray, b: np.ndarray, work: int = PIECE_ENDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs of overlapping tokens, in order of the text, and whether both end where their overlap ends.

    ``a`` and ``b`` hold the ends of the tokens of the same bytes.
    """
    left, right = np.empty(len(a) + len(b), np.int32), np.empty(len(a) + len(b), np.int32)
    new = np.ones(len(a) + len(b), bool)
    both = np.zeros(len(a) + len(b), bool)
    cuts = [x.tolist() for x in diagonal_cuts(a, b, work)]
    for i, j, i_end, j_end in zip(*(x[:-1] for x in cuts), *(x[1:] for x in cuts)):
        own, other = a[i:i_end], b[j:j_end]
        before = np.searchsorted(other, own)  # ends of b before each end of a
        after = np.searchsorted(own, other, "right")
        at = before + np.arange(i + j, i_end + j)
        left[at], right[at] = np.arange(i, i_end), before + j
        at = after + np.arange(i + j, i + j_end)
        left[at], right[at] = after + i, np.arange(j, j_end)
        shared = np.zeros(len(other), bool)
        shared[after > 0] = own[after[after > 0] - 1] == other[after > 0]
        if i and len(other) and a[i - 1] == other[0]:
            shared[0] = True  # its equal is the last end of the piece before
        new[at[shared]] = False
        both[at[shared] - 1] = True
    return left[new], right[new], both[new]


class Vocabulary:
    """The bytes that each token id stands for, and its decimal digits."""

    def __init__(self, tokens: list[bytes]):
        self.letters = np.frombuffer(b"".join(tokens), np.uint8)
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.places = np.cumsum(self.sizes) - self.sizes
        digits = np.arange(len(tokens))[:, None] // 10 ** np.arange(5, -1, -1)
        #: Ids as text of equal length, with zero bytes in front.
        self.written = np.where((digits > 0) | (np.arange(6) == 5), digits % 10 + ord("0"), 0).astype(np.uint8)

    def spelled(self, ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The bytes of all ids one after the other; ``ends`` tells where each ends."""
        sizes = self.sizes[ids]
        at = np.repeat(self.places[ids] - ends + sizes, sizes)
        at += np.arange(len(at))
        return self.letters[at]


class TokenPairs:
    """Encodes texts by a rank table (``a``) and a sentence-piece model (``b``), and finds the tokens that overlap."""

    def __init__(self, ranks_path: str, model_path: str):
        import sentencepiece

        ranks = read_ranks(ranks_path)
        encoder = RankEncoder(ranks, SPLIT_PATTERN)
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        self.encode_a = lambda texts: list(map(encoder.ids, texts))
        self.encode_b = lambda texts: [np.array(ids, np.int32) for ids in model.encode(texts, num_threads=1)]
        by_rank = {rank: token for token, rank in ranks.items()}
        self.a = Vocabulary([by_rank.get(i, b"") for i in range(max(by_rank) + 1)])
        pieces = map(model.id_to_piece, range(model.vocab_size()))
        self.b = Vocabulary([bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("\u2581", " ").encode() for i, p in enumerate(pieces)])

    def _tokens(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts by both tokenizers, and how many each text has; none where its tokens don't spell it."""
        spaced = [" " + t if t else "" for t in texts]
        size = np.array([len(t.encode()) for t in spaced])
        ids = self.encode_a(spaced), self.encode_b(texts)
        good = size > 0
        for own, vocabulary in zip(ids, (self.a, self.b)):
            good &= size == [vocabulary.sizes[x].sum() for x in own]
        while True:
            kept = np.flatnonzero(good).tolist()
            a, b = (np.concatenate([np.empty(0, np.int64), *(own[i] for i in kept)]) for own in ids)
            whole = np.frombuffer("".join([spaced[i] for i in kept]).encode(), np.uint8)
            wrong = np.zeros(len(whole), bool)
            for own, vocabulary in ((a, self.a), (b, self.b)):
                wrong |= vocabulary.spelled(own, np.cumsum(vocabulary.sizes[own])) != whole
            if not wrong.any():
                break
            ends = np.cumsum(size[kept])
            good[np.array(kept)[np.searchsorted(ends, np.flatnonzero(wrong), "right")]] = False
        return a, b, *(np.where(good, [len(x) for x in own], 0) for own in ids)

    def _digests(self, a, b, n_a, n_b, last_a, last_b) -> list[str]:
        """SHA-256 of each text's groups: ids of ``a``, a bar, ids of ``b``; a semicolon between groups."""
        at_a = np.arange(len(a)) + np.repeat(np.append(0, last_b + 1)[:-1], np.diff(last_a, prepend=-1))
        at_b = np.arange(len(b)) + np.repeat(last_a + 1, np.diff(last_b, prepend=-1))
        line = np.full((len(a) + len(b), 7), ord(","), np.uint8)
        line[at_a, :6], line[at_b, :6] = self.a.written[a], self.b.written[b]
        line[at_a[last_a], 6], line[at_b[last_b], 6] = ord("|"), ord(";")
        ends = np.cumsum(n_a + n_b)
        line[ends[n_a > 0] - 1, 6] = 0
        borders = np.append(0, np.cumsum(np.count_nonzero(line, axis=1)))[np.append(0, ends)].tolist()
        text = memoryview(line[line != 0])
        return [hashlib.sha256(text[i:j]).hexdigest() if j > i else "" for i, j in zip(borders, borders[1:])]

    def align(self, texts: list[str]) -> tuple[list[np.ndarray], list[str], np.ndarray]:
        """Per text ``n_a``, ``n_b``, ``n_groups`` and ``n_links``; the digests of its groups; and the id pairs of all links."""
        a, b, n_a, n_b = self._tokens(texts)
        left, right, shared = overlaps(np.cumsum(self.a.sizes[a]), np.cumsum(self.b.sizes[b]))
        last_a, last_b = left[shared], right[shared]
        n_groups = np.diff(np.searchsorted(last_a, np.append(0, np.cumsum(n_a))))
        digests = self._digests(a, b, n_a, n_b, last_a, last_b)
        return [n_a, n_b, n_groups, n_a + n_b - n_groups], digests, a[left].astype(np.int64) << 32 | b[right]


@functools.lru_cache(maxsize=1)
def token_pairs(ranks_path: str, model_path: str) -> TokenPairs:
    """The encoders of this Python process."""
    return TokenPairs(ranks_path, model_path)


COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def _aligned_shards(df: DataFrame, ranks_path: str, model_path: str, text: str, kept: list[str]) -> DataFrame:
    """Shards of documents with their alignment, their distinct token pairs, and the pair of each link by its place there."""
    source = df.select(*[quoted(c) for c in kept], F.coalesce(quoted(text), F.lit("")).alias("__text"))
    fields = [*source.schema.fields[:-1], *[T.StructField(c, T.LongType()) for c in COUNTS], T.StructField("groups_sha256", T.StringType())]
    schema = T.StructType(
        [
            T.StructField("shard", T.LongType()),
            T.StructField("rows", T.ArrayType(T.StructType(fields))),
            T.StructField("pairs", T.ArrayType(T.LongType())),
            T.StructField("times", T.ArrayType(T.LongType())),
            T.StructField("links", T.BinaryType()),
        ]
    )

    def run(batches):
        align = token_pairs(ranks_path, model_path).align
        shard, rows, links, held = TaskContext.get().partitionId() << 33, [], [], 0

        def result():
            pairs, codes, times = np.unique(np.concatenate(links), return_inverse=True, return_counts=True)
            # Links are most of the data: they travel packed.
            data = pa.compress(codes.astype("<u4").tobytes(), "zstd", asbytes=True)
            lists = [one_list([pa.array(x, pa.int64())]) for x in (pairs, times)]
            return pa.RecordBatch.from_arrays([pa.array([shard]), one_list(rows), *lists, pa.array([data])], names=schema.fieldNames())

        for part in slices(batches, "__text", ENCODED_BYTES):
            texts = part.column(len(kept)).to_pylist()
            counts, digests, pairs = align(texts)
            columns = [*part.columns[:-1], *(pa.array(c, pa.int64()) for c in counts), pa.array(digests, pa.string())]
            rows.append(pa.StructArray.from_arrays(columns, [f.name for f in fields]))
            links.append(pairs)
            held += sum(map(len, texts))
            if held >= SHARD_BYTES:
                yield result()
                shard, rows, links, held = shard + 1, [], [], 0
        if rows:
            yield result()

    return source.mapInArrow(run, schema)


def pair_counts(shards: DataFrame) -> DataFrame:
    """How often each pair of ids is linked in all shards, and whether no other pair of its ``b`` id is more often."""
    listed = shards.select(F.inline(F.arrays_zip("pairs", "times")))
    counts = listed.groupBy("pairs").agg(F.sum("times").alias("count"))
    most = F.max("count").over(Window.partitionBy(F.col("pairs").bitwiseAND(F.lit(0xFFFFFFFF))))
    return counts.withColumn("best", F.col("count") == most)


def align_tokens(df: DataFrame, ranks_path: str, model_path: str, text: str = "text", keep=None) -> DataFrame:
    """Compare two tokenizers on each text: a rank table on a space and the text (a), a sentence-piece model on the text (b).

    Adds the numbers of tokens ``n_a`` and ``n_b``, of groups between shared ends ``n_groups`` and
    of overlapping token pairs ``n_links``; ``n_best``, the links whose id pair is the most frequent
    of its b id in the whole corpus (ties included); ``count_sum``, how often the id pairs of its
    links are linked in the corpus, summed over links; and ``groups_sha256``, a digest of the groups.

    A text that is null or empty, or that one of the tokenizers changes, has no tokens: zeros and
    an empty digest. Repeated rows count each. An empty table gives no rows.
    """
    added = [*COUNTS, "n_best", "count_sum", "groups_sha256"]
    kept = [c for c in columns_except(df, added) if keep is None or c in keep]
    shards = kept_table(_aligned_shards(df, ranks_path, model_path, text, kept), "alignment")
    own = shards.select(F.col("shard").alias("of"), F.posexplode("pairs").alias("place", "pairs"))
    looked_up = own.join(pair_counts(shards), "pairs").select("of", "place", "count", "best")
    fields = shards.schema["rows"].dataType.elementType.fields
    sums = [T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType())]
    schema = T.StructType([*fields[:-1], *sums, fields[-1]])

    def run(shard: pa.Table, counts: pa.Table) -> pa.Table:
        rows = shard["rows"].combine_chunks().flatten()
        size = rows.field("n_links").to_numpy()
        links = np.frombuffer(pa.decompress(shard["links"][0].as_buffer(), int(size.sum()) * 4, "zstd"), "<u4")
        place, ends = counts["place"].to_numpy(), np.append(0, np.cumsum(size))
        totals = []
        for column in ("best", "count"):
            values = np.zeros(counts.num_rows, np.int64)
            values[place] = counts[column].to_numpy()
            totals.append(pa.array(np.diff(np.append(0, np.cumsum(values[links]))[ends])))
        columns = [rows.field(f.name) for f in fields]
        return pa.table([*columns[:-1], *totals, columns[-1]], names=schema.fieldNames())

    return shards.select("shard", "rows", "links").groupBy("shard").cogroup(looked_up.groupBy("of")).applyInArrow(run, schema)
