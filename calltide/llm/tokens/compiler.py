"""Compile a byte-level BPE file from the ``tokenizers`` library into two chained transducers."""

import json
import re
from collections.abc import Sequence
from functools import lru_cache
from itertools import islice

import numpy as np
from tokenizers import Tokenizer

from calltide.llm.tokens.merger import PIECE_START, BpeMerger
from calltide.llm.tokens.scan import Scan
from calltide.llm.tokens.splitter import Splitter


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Space and unprintable bytes use code points above 255."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    escaped = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): b for i, b in enumerate(escaped)
    }


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model_options = [
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    ]
    token_options = ["single_word", "lstrip", "rstrip"]
    is_supported = (
        (model["type"], pre_tokenizer.get("type"), spec["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and not any(model[option] for option in model_options)
        and not any(
            token[option] for token in spec["added_tokens"] for option in token_options
        )
    )
    if not is_supported:
        raise ValueError(
            "only plain byte-level BPE without a normalizer can be compiled"
        )


class CompiledTokenizer:
    """Tokenizer that produces the same token counts and ids as the ``tokenizers`` library.

    A special token's literal string is encoded as that token.
    """

    def __init__(self, tokenizer: Tokenizer):
        spec = json.loads(tokenizer.to_str())
        _check_supported(spec)
        self._special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        alphabet = _byte_alphabet()
        vocabulary = spec["model"]["vocab"]
        token_bytes = {
            token: bytes(alphabet[char] for char in token)
            for token in vocabulary
            if set(token) <= alphabet.keys()
        }
        ids = {data: vocabulary[token] for token, data in token_bytes.items()}
        merges = [
            (token_bytes[left], token_bytes[right])
            for left, right in spec["model"]["merges"]
        ]
        self._splitter = Splitter(tokenizer.pre_tokenizer)
        self._merger = BpeMerger(ids, merges)
        self._lengths = np.zeros(max(ids.values()) + 1, np.int32)
        self._lengths[list(ids.values())] = list(map(len, ids))

    def count(self, texts: Sequence[str]) -> list[int]:
        """Count the tokens in each text by summing transition outputs, without computing ids."""
        split_texts = [self._special.split(text) for text in texts]
        scan, _, ends = self._scan(
            [plain for parts in split_texts for plain in parts[::2]]
        )
        counts = iter(np.diff(scan.totals_before(ends), prepend=0).tolist())
        special_counts = (len(parts) // 2 for parts in split_texts)
        return [
            n_special + sum(islice(counts, n_special + 1))
            for n_special in special_counts
        ]

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """Return each text's token ids, packed as little-endian unsigned 32-bit integers."""
        split_texts = [self._special.split(text) for text in texts]
        plain_ids = iter(
            self._plain_ids([plain for parts in split_texts for plain in parts[::2]])
        )
        return [
            b"".join(
                (
                    self._special_ids[part].to_bytes(4, "little")
                    if position % 2
                    else next(plain_ids)
                )
                for position, part in enumerate(parts)
            )
            for parts in split_texts
        ]

    def _scan(self, texts: Sequence[str]) -> tuple[Scan, np.ndarray, np.ndarray]:
        """Run both transducers and return the merge scan, piece-start mask and text end offsets."""
        encoded = [text.encode() for text in texts]
        data = np.frombuffer(b"".join(encoded), np.uint8)
        is_piece_start = np.zeros(len(data), bool)
        is_piece_start[data & 0xC0 != 0x80] = self._splitter.piece_starts(texts)
        self._merger.prepare()
        scan = Scan(self._merger, data + is_piece_start * np.uint16(PIECE_START))
        return scan, is_piece_start, np.cumsum(list(map(len, encoded)))

    def _plain_ids(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return the token ids of texts that contain no special tokens.

        Each state records its last token, so ids are recovered by backtracking from each piece's end.
        """
        scan, is_piece_start, ends = self._scan(texts)
        last_ids = self._merger.last_ids(scan.states())
        is_token_end = np.roll(is_piece_start, -1)
        positions = np.flatnonzero(is_token_end)
        while positions.size:
            positions = positions - self._lengths[last_ids[positions]]
            positions = positions[~is_token_end[positions]]
            is_token_end[positions] = True
        positions = np.flatnonzero(is_token_end)
        return np.split(
            last_ids[positions].astype("<u4"), np.searchsorted(positions, ends[:-1])
        )


@lru_cache(maxsize=1)
def compile_tokenizer(path: str) -> CompiledTokenizer:
    """Compile the tokenizer ``.json`` file at ``path``. Executors do not need access to it."""
    return CompiledTokenizer(Tokenizer.from_file(path))
