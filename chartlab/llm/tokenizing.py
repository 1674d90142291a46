"""Encode batches of text as token ids using a Hugging Face `tokenizers` JSON definition.

The library spends most of its time on offsets and alignments that are not needed here. For plain
byte-level BPE, each distinct word is encoded once, and ordinary words go through tiktoken, which
applies the same merges three times as fast. Any other tokenizer encodes whole texts.
"""

import json
import os
import re
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from chartlab.llm.ragged import Ragged
from chartlab.llm.wordwise import CUT_BEFORE, SPLIT_PATTERN, encode_wordwise

# Byte-level vocabularies map these bytes to themselves and the rest to code points from U+0100.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Beyond Latin, Greek and Cyrillic, the two libraries may follow different versions of Unicode.
_OTHER_SCRIPTS = "[^\x00-ԯ]"


def derive_tiktoken_ranks(tokenizer_json: str) -> dict[bytes, int] | None:
    """Return tiktoken ranks that reproduce the tokenizer on each word, or None if not guaranteed.

    The tokenizer merges only its listed pairs, while tiktoken merges any pair that forms a token.
    They are equivalent if ids increase in merge order and every token encodes to itself.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    config = json.loads(tokenizer.to_str())
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    is_plain_bpe = (
        (pre_tokenizer.get("type"), model["type"]) == ("ByteLevel", "BPE")
        and pre_tokenizer["use_regex"]
        and not (
            pre_tokenizer["add_prefix_space"]
            or config["normalizer"]
            or model["dropout"]
        )
        and not any(map(_crosses_word_boundaries, config["added_tokens"]))
    )
    if not is_plain_bpe:
        return None
    remapped_bytes = sorted(set(range(256)) - set(_VISIBLE_BYTES))
    char_to_byte = {chr(byte): byte for byte in _VISIBLE_BYTES}
    char_to_byte |= {chr(256 + i): byte for i, byte in enumerate(remapped_bytes)}
    tokens = [*char_to_byte, *map("".join, model["merges"])]
    if any(
        [piece.value for piece in tokenizer.model.tokenize(token)] != [token]
        for token in tokens
    ):
        return None
    ids = [model["vocab"][token] for token in tokens]
    if ids[256:] != sorted(set(ids[256:])):
        return None
    return {
        bytes(map(char_to_byte.get, token)): rank for token, rank in zip(tokens, ids)
    }


def build_text_encoder(
    tokenizer_json: str, ranks: dict[bytes, int] | None, cache: dict
) -> Callable[[pa.Array], Ragged]:
    """Build a text-to-ids encoder that adds no special tokens and treats null text as empty."""
    # Each task has one core, and extra tokenizer threads would each allocate their own memory.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_with_tokenizer(text: str | None) -> list[int]:
        return tokenizer.encode_batch_fast([text or ""], add_special_tokens=False)[
            0
        ].ids

    if ranks is None:
        return lambda texts: _to_ragged(
            list(map(encode_with_tokenizer, texts.to_pylist()))
        )
    fast_encoder = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    added_patterns = (
        re.escape(token.content)
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    needs_fallback = re.compile("|".join([_OTHER_SCRIPTS, *added_patterns])).search

    def encode_words(words: list[str]) -> Ragged:
        return _to_ragged(
            [
                (
                    encode_with_tokenizer(w)
                    if needs_fallback(w)
                    else fast_encoder.encode_ordinary(w)
                )
                for w in words
            ]
        )

    return lambda texts: encode_wordwise(texts, encode_words, cache)


def _crosses_word_boundaries(token: dict) -> bool:
    depends_on_context = token["lstrip"] or token["rstrip"] or token["single_word"]
    return depends_on_context or not set(CUT_BEFORE).isdisjoint(token["content"])


def _to_ragged(id_lists: list[list[int]]) -> Ragged:
    return Ragged.of_sizes(
        np.fromiter(chain.from_iterable(id_lists), np.int32), list(map(len, id_lists))
    )
