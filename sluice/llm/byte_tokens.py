"""Fast token ids for byte-level BPE vocabularies.

A column of texts is cut at single spaces, where the split pattern always
cuts too, and every distinct chunk of the column is encoded only once.
"""

from __future__ import annotations

import json
import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The split pattern of byte-level BPE files with use_regex.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
           r"|\s+(?!\S)|\s+")
# A space that ends a run of white space which is not followed by a word: there
# the pattern does not cut before the space.
RUNS = r"[\s\v\x{85}\p{Z}] ([\s\v\x{85}\p{Z}]|\z)"

# A space, then text that neither starts nor ends with white space.
PLAIN = r"(?s)\A [^\s\v\x{85}\p{Z}](.*[^\s\v\x{85}\p{Z}])?\z"


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in such vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteTokenizer:
    """Gives the ids that the tokenizers library gives for the same file."""

    def __init__(self, tokenizer_json: str):
        import numpy as np
        import tiktoken

        spec, letters = json.loads(tokenizer_json), byte_letters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): rank
                 for token, rank in spec["model"]["vocab"].items() if token not in self.special}
        self.encoding = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks,
                                          special_tokens=self.special)
        self.token_bytes = np.zeros(max([*ranks.values(), *self.special.values()]) + 1, np.int64)
        for token, rank in ranks.items():
            self.token_bytes[rank] = len(token)

    def encode(self, texts):
        """Ids of an Arrow string column, concatenated, and the end of each text."""
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        text, empty = pa.large_string(), pa.scalar("", pa.large_string())
        texts = pc.fill_null(texts.cast(text), empty)
        whole = pc.match_substring_regex(texts, RUNS)
        for token in self.special:
            whole = pc.or_(whole, pc.match_substring(texts, token))
        chunks = pc.split_pattern(pc.if_else(whole, empty, texts), " ")
        ends = chunks.offsets.to_numpy()[1:]
        flat = chunks.flatten()
        first = np.zeros(len(flat), bool)
        first[chunks.offsets.to_numpy()[:-1]] = True
        flat = pc.if_else(pa.array(first), flat, pc.binary_join_element_wise(
            empty, flat, pa.scalar(" ", text)))
        coded = flat.dictionary_encode()
        ids, lengths = self._encode_chunks(coded.dictionary)
        lists = pa.LargeListArray.from_arrays(np.concatenate([[0], np.cumsum(lengths)]), pa.array(ids))
        index = coded.indices.to_numpy()
        tokens = lists.take(coded.indices).flatten().to_numpy()
        ends = np.concatenate([[0], np.cumsum(lengths[index])])[ends]
        if not pc.any(whole).as_py():
            return tokens, ends
        parts = np.split(tokens, ends[:-1])
        for row in np.flatnonzero(whole.to_numpy(zero_copy_only=False)).tolist():
            parts[row] = np.array(self.encoding.encode(
                texts[row].as_py(), allowed_special="all"), np.uint32)
        return np.concatenate(parts), np.cumsum([len(p) for p in parts])

    def _encode_chunks(self, chunks):
        """Ids of distinct chunks, concatenated, and the number for each.

        Chunks that are a space and a word give the same ids when they follow
        each other in one text, so they are encoded in one call.
        """
        import numpy as np
        import pyarrow.compute as pc

        plain = pc.match_substring_regex(chunks, PLAIN).to_numpy(zero_copy_only=False)
        joined = chunks.filter(plain)
        ids = self.encoding.encode_to_numpy("".join(joined.to_pylist()), disallowed_special=())
        ends = np.cumsum(pc.binary_length(joined).to_numpy())
        upto = np.searchsorted(np.cumsum(self.token_bytes[ids]), ends, "right")
        lengths = np.zeros(len(chunks), np.int64)
        lengths[plain] = np.diff(np.concatenate([[0], upto]))
        other = [self.encoding.encode_ordinary(c) for c in chunks.filter(~plain).to_pylist()]
        lengths[~plain] = [len(x) for x in other]
        out = np.empty(lengths.sum(), np.uint32)
        from_plain = np.repeat(plain, lengths)
        out[from_plain] = ids
        out[~from_plain] = [i for x in other for i in x]
        return out, lengths
