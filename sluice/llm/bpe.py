"""BPE encoding with forced boundaries, and decoding.

Two neighbouring bytes that stand side by side in no vocabulary token can never
be merged over, whatever surrounds them.  Words are cut at all such places and
the fragments are encoded on their own; their ids in a row are those of the
word.  Fragments are short and recur often, so each is merged only once.
"""

from __future__ import annotations

import heapq
import json
import re
import sys
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.byte_tokens import byte_letters
from sluice.llm.common import slices

cloudpickle.register_pickle_by_value(sys.modules[__name__])

NEVER = 1 << 62  # the rank of a pair that does not merge
LONG = 256       # bytes of a fragment that is merged on its own
STEP = 1 << 22   # bytes of text encoded at once, which bounds the memory of a task
KNOWN = 500_000  # chunks whose ids are kept for later texts
# Characters that are their own normal form and have one lower-case letter in
# every Unicode version; other texts go through the library's normalizer.
SIMPLE = r"\A[\x{00}-\x{12F}\x{131}-\x{2FF}]*\z"


class ForcedBoundaryBpe:
    """Encodes as the tokenizers library does for a file with byte letters, a
    word suffix, lower case and a split pattern that drops white space."""

    def __init__(self, tokenizer_json: str):
        import numpy as np
        import regex
        from tokenizers import Tokenizer

        spec = json.loads(tokenizer_json)
        model, letters = spec["model"], byte_letters()
        self.ids, self.suffix = model["vocab"], model["end_of_word_suffix"] or ""
        self.merges = {}
        for rank, (left, right) in enumerate(model["merges"]):
            self.merges[self.ids[left], self.ids[right]] = (rank, self.ids[left + right])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        names = {i: token for token, i in [*self.ids.items(), *self.special.items()]}
        self.names = [names.get(i, "") for i in range(max(names) + 1)]
        self.inside = np.zeros((256, 256), bool)  # byte pairs that some token holds
        for token in self.ids:
            own = [letters[c] for c in token.removesuffix(self.suffix) if c in letters]
            self.inside[own[:-1], own[1:]] = True
        self.library = Tokenizer.from_str(tokenizer_json)
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(pattern).findall
        named = {byte: letter for letter, byte in letters.items()}
        # Ids of single bytes, within a word and at its end.
        self.byte_ids = np.array([[self.ids[named[b] + end] for b in range(256)]
                                  for end in ("", self.suffix)], np.int64)
        keys = np.array([left << 32 | right for left, right in self.merges], np.int64)
        order = np.argsort(keys)
        self.pair_keys = np.append(keys[order], NEVER)
        self.pair_ranks = np.append(order, NEVER)
        self.merged_ids = np.array([merged for _, merged in self.merges.values()], np.int64)
        self.forget()

    def ranks(self, left, right):
        """The rank of each pair of ids, NEVER if they do not merge."""
        import numpy as np

        keys = left << 32 | right
        at = np.searchsorted(self.pair_keys, keys)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NEVER)

    def encode_words(self, words: list[bytes]):
        """Ids of distinct non-empty words, concatenated, and their number for
        each word.  Cuts all words at forced boundaries and merges all
        fragments side by side, one pair in each at a time."""
        import numpy as np

        data = np.frombuffer(b"".join(words), np.uint8)
        if not len(data):
            return np.empty(0, np.int64), np.zeros(len(words), np.int64)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(sizes)
        last = np.zeros(len(data), np.int64)
        last[ends - 1] = 1
        ids = self.byte_ids[last, data]
        cut = np.ones(len(data), bool)  # a fragment starts here
        cut[1:] = ~self.inside[data[:-1], data[1:]]
        cut[ends[:-1]] = True
        keep = np.ones(len(data), bool)
        starts = np.flatnonzero(cut)
        lengths = np.diff(np.append(starts, len(data)))
        for start, length in zip(starts[lengths > LONG].tolist(), lengths[lengths > LONG].tolist()):
            merged = self.merge(ids[start:start + length].tolist())
            ids[start:start + len(merged)] = merged
            keep[start + len(merged):start + length] = False
        where = np.flatnonzero(np.repeat((lengths > 1) & (lengths <= LONG), lengths))
        own, starts = ids[where], np.flatnonzero(cut[where])
        ranks = np.full(len(own), NEVER)  # of each id with the next in its fragment
        followed = ~np.append(cut[where][1:], True)[:len(own)]
        inner = np.flatnonzero(followed)
        ranks[inner] = self.ranks(own[inner], own[inner + 1])
        while len(own):
            best = np.minimum.reduceat(ranks, starts)
            lengths = np.diff(np.append(starts, len(own)))
            going = best < NEVER
            hits = np.flatnonzero((ranks == np.repeat(best, lengths)) & (ranks < NEVER))
            fragment = np.repeat(np.arange(len(starts)), lengths)
            hits = hits[np.append(True, fragment[hits][1:] != fragment[hits][:-1])[:len(hits)]]
            own[hits] = self.merged_ids[ranks[hits]]
            ids[where[hits]] = own[hits]
            keep[where[hits + 1]] = False
            ranks[hits] = ranks[hits + 1]  # only whether a neighbour follows matters now
            final = np.zeros(len(own), bool)
            final[starts + lengths - 1] = True
            final[hits] = final[hits + 1]
            stay = np.repeat(going, lengths)
            stay[hits + 1] = False
            moved = np.cumsum(stay) - 1
            changed = moved[hits]
            own, where, ranks, final = own[stay], where[stay], ranks[stay], final[stay]
            starts = np.flatnonzero(np.append(True, final[:-1])[:len(own)])
            first = np.zeros(len(own), bool)
            first[starts] = True
            redo = np.concatenate([changed, changed[~first[changed]] - 1])
            open_ = redo[~final[redo]]
            ranks[redo] = NEVER
            ranks[open_] = self.ranks(own[open_], own[open_ + 1])
        return ids[keep], np.add.reduceat(keep.astype(np.int64), ends - sizes)

    def merge(self, ids: list[int | None]) -> list[int]:
        """Merges the pair of lowest rank, leftmost first, until none is left:
        for fragments so long that each merge must not look at all of it."""
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        heap: list[tuple[int, int, int, int, int]] = []

        def offer(i: int, j: int) -> None:
            if i >= 0 and j < len(ids) and (found := self.merges.get((ids[i], ids[j]))):
                heapq.heappush(heap, (found[0], i, ids[i], ids[j], found[1]))

        for i in range(len(ids) - 1):
            offer(i, i + 1)
        while heap:
            _, i, left, right, merged = heapq.heappop(heap)
            j = after[i]
            if ids[i] != left or j >= len(ids) or ids[j] != right:
                continue  # one of the two has been merged meanwhile
            ids[i], ids[j] = merged, None
            after[i] = after[j]
            if after[j] < len(ids):
                before[after[j]] = i
            offer(before[i], i)
            offer(i, after[i])
        return [i for i in ids if i is not None]

    def encode_text(self, text: str) -> list[int]:
        """Ids of any text, special tokens included, by the library's normalizer."""
        if not text:
            return []
        ids = []
        for part in re.split("(" + "|".join(map(re.escape, self.special)) + ")", text) \
                if self.special else [text]:
            if part in self.special:
                ids.append(self.special[part])
            else:
                words = self.words(self.library.normalizer.normalize_str(part))
                ids += self.encode_words([word.encode() for word in words])[0].tolist()
        return ids

    def encode_chunks(self, chunks: list[str]):
        """Id lists of all chunks known so far, and the place of each given one.
        A chunk is text without spaces; it is encoded when it first occurs."""
        import numpy as np
        import pyarrow as pa

        if len(self.known) > KNOWN or len(self.known_ids) > 8 * KNOWN:
            self.forget()
        fresh = [chunk for chunk in chunks if chunk not in self.known]
        if fresh:
            words, counts = self.split_chunks(fresh)
            words = pa.array(words, pa.large_string()).dictionary_encode()
            ids, sizes = self.encode_words(
                words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist())
            by_word = pa.LargeListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]),
                                                    pa.array(ids.astype(np.uint32)))
            upto = np.concatenate([[0], np.cumsum(sizes[words.indices.to_numpy()])])
            ends = upto[np.cumsum(counts)].astype(np.int64)
            self.known.update(zip(fresh, range(len(self.known), len(self.known) + len(fresh))))
            self.known_ends = np.concatenate([self.known_ends, self.known_ends[-1] + ends])
            self.known_ids = np.concatenate([
                self.known_ids, by_word.take(words.indices).flatten().to_numpy()])
        return (pa.LargeListArray.from_arrays(self.known_ends, pa.array(self.known_ids)),
                np.fromiter(map(self.known.__getitem__, chunks), np.int64, len(chunks)))

    def split_chunks(self, chunks: list[str]) -> tuple[list[str], list[int]]:
        """The words of all chunks in a row, and their number for each chunk.

        All chunks are split in one call.  Words leave out nothing but white space,
        so their lengths tell where a chunk without any ends."""
        import numpy as np

        words = self.words("\n".join(chunks))
        sizes = np.fromiter(map(len, chunks), np.int64, len(chunks))
        upto = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        if len(words) and upto[-1] == sizes.sum():
            return words, np.diff(np.searchsorted(upto, np.cumsum(sizes), "right"), prepend=0)
        found = [self.words(chunk) for chunk in chunks]
        return [word for own in found for word in own], [len(own) for own in found]

    def forget(self) -> None:
        """Empties the store of known chunks."""
        import numpy as np

        self.known: dict[str, int] = {}
        self.known_ends, self.known_ids = np.zeros(1, np.int64), np.empty(0, np.uint32)

    def encode(self, texts):
        """Ids of an Arrow string column, concatenated, and the end of each text."""
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        kind = pa.large_string()
        empty = pa.scalar("", kind)
        texts = pc.fill_null(texts.cast(kind), empty)
        simple = pc.match_substring_regex(texts, SIMPLE)
        for token in self.special:
            simple = pc.and_(simple, pc.invert(pc.match_substring(texts, token)))
        plain = pc.replace_substring(pc.utf8_lower(pc.if_else(simple, texts, empty)), "\n", " ")
        chunks = pc.split_pattern(plain, " ")
        coded = chunks.flatten().dictionary_encode()
        lists, places = self.encode_chunks(
            coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        places = places[coded.indices.to_numpy()]
        tokens = lists.take(pa.array(places)).flatten().to_numpy()
        ends = np.concatenate([[0], np.cumsum(np.diff(lists.offsets.to_numpy())[places])])[
            chunks.offsets.to_numpy()[1:]]
        other = np.flatnonzero(~simple.to_numpy(zero_copy_only=False)).tolist()
        if not other:
            return tokens, ends
        parts = np.split(tokens, ends[:-1])
        for row in other:
            parts[row] = np.array(self.encode_text(texts[row].as_py()), np.uint32)
        return np.concatenate(parts), np.cumsum([len(p) for p in parts])

    def decode(self, ids, ends):
        """The text of each id sequence: token names joined by spaces, as the
        library does for a file without a decoder."""
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        names = pa.array(self.names, pa.large_string()).take(pa.array(ids))
        return pc.binary_join(pa.LargeListArray.from_arrays(
            np.concatenate([[0], ends]).astype(np.int64), names), pa.scalar(" ", pa.large_string()))


def encode_documents(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Encode every whole text of ``docs`` (doc_id, text; more columns are
    ignored) and decode the ids again.

    ``tokenizer_json`` is the content of the vocabulary file.  Returns one row
    per row of ``docs``: doc_id, n_tokens, ids (little-endian unsigned 32-bit,
    as ``numpy.frombuffer`` reads them) and decoded.  A null text is empty.
    """
    def run(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        bpe = ForcedBoundaryBpe(tokenizer_json)
        for batch in batches:
            for part in slices(batch, 1, STEP):
                ids, ends = bpe.encode(part.column(1))
                flat, cuts = ids.astype("<u4").tobytes(), [0, *ends.tolist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.diff(cuts)),
                     pa.array([flat[4 * a:4 * b] for a, b in zip(cuts, cuts[1:])], pa.binary()),
                     bpe.decode(ids, ends).cast(pa.string())],
                    names=["doc_id", "n_tokens", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_tokens long, ids binary, decoded string")
