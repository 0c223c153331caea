"""Token ids of a byte-level BPE vocabulary."""

from __future__ import annotations

import json
from collections.abc import Callable

import numpy as np
import tiktoken

#: How byte-level BPE files split text before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
SPLIT = WORDS + r"|\s+(?!\S)|\s+"
#: The same where no white space follows on another; without looking ahead it takes less time.
SINGLE_SPACED = WORDS + r"|\s"


def id_type(tokenizer_json: str) -> np.dtype:
    """The narrowest little-endian type that holds all token ids of a ``tokenizers`` file."""
    spec = json.loads(tokenizer_json)
    most = max([*spec["model"]["vocab"].values(), *(token["id"] for token in spec["added_tokens"])])
    return np.dtype("<u2" if most < 1 << 16 else "<u4")


def encoder(tokenizer_json: str) -> Callable[[str], np.ndarray]:
    """A function from text to token ids for the content of a ``tokenizers`` JSON file.

    The file must hold a byte-level BPE model whose ids follow the order of its merges; its
    ids are then the ranks that tiktoken merges by, several times faster.  Strings of added
    tokens in a text become those tokens.
    """
    spec = json.loads(tokenizer_json)
    vocabulary = spec["model"]["vocab"]
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {token["content"]: token["id"] for token in spec["added_tokens"]}
    merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
    ids = [vocabulary[a + b] for a, b in merges]
    if spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["normalizer"] or ids != sorted(ids):
        raise ValueError("a byte-level BPE file with ids in the order of its merges is needed")
    ranks = {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items() if token not in special}
    whole, single = (tiktoken.Encoding("file", pat_str=p, mergeable_ranks=ranks, special_tokens=special) for p in (SPLIT, SINGLE_SPACED))

    def encode(text: str) -> np.ndarray:
        encoding = single if len(" ".join(text.split())) == len(text) else whole
        return encoding.encode_to_numpy(text, allowed_special="all")

    return encode
