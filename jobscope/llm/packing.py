"""Pack tokenised documents into as few fixed-length training sequences as possible.

Documents are tokenised once, into small piece rows. The pieces are dealt at random
into groups of about ``GROUP`` rows, and each group is packed on its own by bin
completion: the largest remaining piece opens a sequence, the undominated fillings of
the room beside it are tried, fullest first, and a branch ends once its wasted room
rules out fewer sequences than the best solution so far. A best-fit packing is the first
such solution. Only a group's last sequences can stay part-filled.
"""

from __future__ import annotations

import sys
import zlib
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobscope.session import shared_dir
from jobscope.sources.python_tasks import ship_with_tasks

ship_with_tasks(sys.modules[__name__])

GROUP = 16_384
NODES = 20_000  # tried beyond a first full solution
# How the byte-level vocabulary divides a text before merging: contractions, runs of letters, of digits
# or of other signs, each with one leading space, and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The token library gives up on far longer runs of blanks, as it tries to end them at each place.
LONG_BLANKS = 100_000
LONG_RUN = regex.compile(rf"\p{{White_Space}}{{{LONG_BLANKS},}}")


class Lengths:
    """The pieces still to be packed: how many there are of each length."""

    def __init__(self, lengths: Sequence[int]):
        self.count = Counter(lengths)
        self.present = sum(1 << n for n in self.count)

    def largest(self, most: int) -> int:
        """The largest length up to ``most``; 0 if there is none."""
        return max(0, (self.present & ((2 << most) - 1)).bit_length() - 1)

    def take(self, length: int) -> None:
        self.count[length] -= 1
        if not self.count[length]:
            self.present ^= 1 << length

    def put(self, length: int) -> None:
        self.count[length] += 1
        self.present |= 1 << length

    def undominated(self, room: int) -> list[tuple[int, ...]]:
        """Fillings that use more of the room than every filling of larger pieces, the fullest last."""
        if self.present >> room & 1:
            return [(room,)]
        lengths = sorted(n for n, copies in self.count.items() if copies and n <= room)
        sums, within = [1], (2 << room) - 1  # bit s of sums[i]: the i shortest lengths can use s of the room
        for length in lengths:
            reached, copies, step = sums[-1], min(self.count[length], room // length), 1
            while copies:
                step = min(step, copies)
                reached |= reached << length * step & within
                copies, step = copies - step, 2 * step
            sums.append(reached)
        fullest, found, least = sums[-1].bit_length() - 1, [], 0
        while least <= fullest:
            found.append(self._largest_pieces(lengths, sums, room, least))
            least = sum(found[-1]) + 1
        return found

    def _largest_pieces(self, lengths: list[int], sums: list[int], room: int, least: int) -> tuple[int, ...]:
        """Of the fillings that use at least ``least`` of the room, the one with the largest pieces."""
        filling, i = [], len(lengths)
        while i := bisect_right(lengths, room, hi=i):
            i -= 1
            copies = min(self.count[lengths[i]], room // lengths[i])
            while not sums[i] >> max(0, least - copies * lengths[i]) & (2 << room - max(copies * lengths[i], least)) - 1:
                copies -= 1
            filling += [lengths[i]] * copies
            room, least = room - copies * lengths[i], max(0, least - copies * lengths[i])
        return tuple(filling)


def best_fit(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Largest pieces first, each into the fullest sequence that has room."""
    open_bins: dict[int, list[list[int]]] = defaultdict(list)
    rooms, packed = 0, []
    for length in sorted(lengths, reverse=True):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            target = open_bins[room].pop()
            if not open_bins[room]:
                rooms ^= 1 << room
        else:
            room, target = capacity, []
            packed.append(target)
        target.append(length)
        open_bins[room - length].append(target)
        rooms |= 1 << (room - length)
    return packed


def fewest_possible(lengths: Sequence[int], capacity: int) -> int:
    """No packing has fewer sequences: by total length, and by pieces of which no two share a sequence."""
    return max(-(-sum(lengths) // capacity), sum(2 * n > capacity for n in lengths))


def bin_completion(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack ``lengths`` (1 to ``capacity`` each); returns the lengths in each sequence."""
    best = best_fit(lengths, capacity)
    fewest, total = fewest_possible(lengths, capacity), sum(lengths)
    left, packed, choices, waste = Lengths(lengths), [], [], 0
    for _ in range(NODES + 2 * len(best)):
        if len(best) <= fewest:
            break
        allowed = (len(best) - 1) * capacity - total
        if left.present and waste <= allowed:
            largest = left.largest(capacity)
            left.take(largest)
            options = [(largest, *filling) for filling in left.undominated(capacity - largest)]
            left.put(largest)
            choices.append(options)
        else:
            if not left.present and len(packed) < len(best):
                best = [list(filled) for filled in packed]
            while choices and not choices[-1]:
                choices.pop()
                if packed:
                    waste -= capacity - sum(packed[-1])
                    for length in packed.pop():
                        left.put(length)
            if not choices:
                break
            if len(packed) == len(choices):
                waste -= capacity - sum(packed[-1])
                for length in packed.pop():
                    left.put(length)
        filled = choices[-1].pop()
        for length in filled:
            left.take(length)
        packed.append(filled)
        waste += capacity - sum(filled)
    return best


def _pack_group(capacity: int):
    def pack(pieces: pd.DataFrame) -> pd.DataFrame:
        rows = defaultdict(list)
        for row, length in enumerate(pieces["length"]):
            rows[length].append(row)
        sequence, offset = np.zeros(len(pieces), np.int64), np.zeros(len(pieces), np.int64)
        for number, filled in enumerate(bin_completion(pieces["length"].tolist(), capacity)):
            at = 0
            for length in filled:
                row = rows[length].pop()
                sequence[row], offset[row] = number, at
                at += length
        group = pieces["group"].astype("int64")
        return pieces.drop(columns="group").assign(sequence_id=group * 2 ** 32 + sequence, offset=offset)

    return pack


def tokenizer(vocabulary: dict[bytes, int], special: dict[str, int]) -> Callable[[str], np.ndarray]:
    """Gives the token ids of any text. Very long runs of blanks, which are one word each, are encoded on their own."""
    import tiktoken

    usual, blanks = (tiktoken.Encoding("pieces", pat_str=pattern, mergeable_ranks=vocabulary, special_tokens=special)
                     for pattern in (SPLIT, r"\s+"))
    encode = lambda text: usual.encode_to_numpy(text, allowed_special="all")

    def ids(text: str) -> np.ndarray:
        found, done = [], 0
        for run in LONG_RUN.finditer(text) if len(text) >= LONG_BLANKS else ():
            start, end = run.span()
            if end < len(text) and not text.startswith(tuple(special), end):
                end -= 1  # the last blank belongs to the word behind it
            found += [encode(text[done:start]), blanks.encode_to_numpy(text[start:end])]
            done = end
        return np.concatenate([*found, encode(text[done:])]) if found else encode(text)

    return ids


def token_pieces(docs: DataFrame, vocabulary: dict[bytes, int], special: dict[str, int], capacity: int,
                 end_id: int = 0, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's token ids, ``end_id`` last, cut into pieces of at most ``capacity``.

    Only longer documents are cut; their first piece takes what full pieces leave over. Returns ``key``,
    ``piece``, ``start``, ``length`` and ``ids_crc32``, the checksum of the ids as little-endian 32-bit numbers.
    """
    shipped = docs.sparkSession.sparkContext.broadcast((vocabulary, special))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids_of = tokenizer(*shipped.value)
        for batch in batches:
            found = []
            for owner, content in zip(batch[key], batch["text"]):
                ids = np.append(ids_of(content), end_id).astype("<u4")
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids), capacity), len(ids)]
                found += [(owner, i, a, b - a, zlib.crc32(ids[a:b].tobytes()))
                          for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            yield pd.DataFrame(found, columns=[key, "piece", "start", "length", "ids_crc32"])

    rows = docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("text"))
    schema = StructType([rows.schema[key]]).add("piece", "integer")
    for name in ("start", "length", "ids_crc32"):
        schema.add(name, "long")
    return rows.mapInPandas(cut, schema)


def pack_documents(docs: DataFrame, vocabulary: dict[bytes, int], special: dict[str, int] | None = None,
                   capacity: int = 2048, end_id: int = 0, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Where every piece of every document goes: the columns of ``token_pieces``, ``sequence_id`` and ``offset``.

    Sequences are filled from offset 0 without gaps. NULL and empty texts are documents of ``end_id`` alone, repeated
    rows are packed each, other columns are ignored, and an empty table gives no rows.
    """
    shared_dir(docs.sparkSession)
    pieces = token_pieces(docs, vocabulary, special or {}, capacity, end_id, key, text).checkpoint()
    groups = max(1, -(-pieces.count() // GROUP))
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
    schema = StructType(list(pieces.schema.fields)).add("sequence_id", "long").add("offset", "long")
    return dealt.groupBy("group").applyInPandas(_pack_group(capacity), schema)
