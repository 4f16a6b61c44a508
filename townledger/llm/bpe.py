"""Encode and decode text with a byte-pair encoding (BPE) vocabulary, using vectorized numpy merges.

Each task splits its texts into words, deduplicates them, and stores their symbols in one flat array. Each iteration
merges the lowest-ranked pair of every word, looking up ranks by binary search over the sorted pair keys, and removes
finished words from the array. Long words also merge pairs whose rank is a local minimum within the maximum token
length, so the iteration count does not grow with word length. No shuffle is required.

Vocabularies are byte-level BPE files from the ``tokenizers`` library. Token ids and decoded text match its output.
"""

import json
import os
import sys
import unicodedata
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, length, make_valid_utf8, sha2
from tokenizers import Tokenizer

from townledger.errors import ConfigurationError
from townledger.llm.batches import flatten_to_bytes, slice_by_size

# Built-in word pattern of the byte-level pre-tokenizer.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Common word pattern for tokenizers that drop whitespace, and the normalizer that collapses whitespace to one space.
_NO_WHITESPACE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}

# Byte-level tokens map printable Latin-1 bytes to themselves, and all other bytes to code points starting at 256.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
_BYTE_TO_CHAR = [
    chr(byte if byte in _PRINTABLE else 256 + _UNPRINTABLE.index(byte))
    for byte in range(256)
]
_CHAR_TO_BYTE = {character: byte for byte, character in enumerate(_BYTE_TO_CHAR)}

_NO_MERGE = np.iinfo(np.int32).max
_SLICE_BYTES = 4 * 1024 * 1024

# Shorter words need too few iterations to justify the local-minimum search. This threshold does not affect the ids.
_LONG_WORD_THRESHOLD = 512


def _recent_unicode_pattern() -> str:
    """Build a regex character class of the letters, marks and digits added after Unicode 3.2.

    Python and the ``tokenizers`` library ship different Unicode versions, and may classify or normalize these
    characters differently. They agree on all other characters.
    """
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    word_chars = "".join(regex.findall(r"[\p{L}\p{M}\p{N}]+", all_chars))
    codes = [
        ord(character)
        for character in word_chars
        if unicodedata.ucd_3_2_0.category(character) == "Cn"
    ]
    runs = (
        [code for _, code in run]
        for _, run in groupby(enumerate(codes), lambda pair: pair[1] - pair[0])
    )
    return "[" + "".join(rf"\x{{{run[0]:X}}}-\x{{{run[-1]:X}}}" for run in runs) + "]"


class Vocabulary:
    """A tokenizer file loaded into arrays. At a few megabytes, it is shipped to executors in the UDF closure."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        self._read_splitting(config)
        self._read_merges(config["model"])
        self._read_decoding(config)
        tokenizer = Tokenizer.from_file(path)
        self._library_steps = tokenizer.normalizer, tokenizer.pre_tokenizer
        self._recent = _recent_unicode_pattern()

    def _read_splitting(self, config: dict) -> None:
        normalizer = config["normalizer"]
        pre_tokenizer = config["pre_tokenizer"] or {"type": None}
        self._normalizers = (
            normalizer.get("normalizers", [normalizer]) if normalizer else []
        )
        if any(
            step["type"] not in ("NFC", "NFD", "Lowercase", "Replace")
            for step in self._normalizers
        ):
            raise ConfigurationError(
                "only NFC, NFD, Lowercase and Replace normalizers are supported"
            )

        match pre_tokenizer.get("pretokenizers", [pre_tokenizer]):
            case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
                self._word = regex.compile(BYTE_LEVEL_PATTERN)
            case [
                {
                    "type": "Split",
                    "pattern": {"Regex": pattern},
                    "behavior": "Removed",
                    "invert": True,
                },
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ]:
                self._word = regex.compile(pattern)
                if pattern == _NO_WHITESPACE_PATTERN:
                    # Words never contain whitespace, so normalizing it would add a pass without changing any ids.
                    self._normalizers = [
                        step
                        for step in self._normalizers
                        if step != _WHITESPACE_NORMALIZER
                    ]
            case _:
                raise ConfigurationError(
                    "only byte-level pre-tokenizers with one word pattern are supported"
                )

        added_tokens = config["added_tokens"]
        for token in added_tokens:
            has_options = any(
                token[option]
                for option in ("single_word", "lstrip", "rstrip", "normalized")
            )
            if has_options or self._word.fullmatch(token["content"]):
                raise ConfigurationError(
                    f"the added token {token['content']} is not a plain special token"
                )
        self._special_ids = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )

    def _read_merges(self, model: dict) -> None:
        if model["type"] != "BPE" or any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ):
            raise ConfigurationError("only plain BPE models are supported")
        vocab = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        self._longest_token = max(map(len, vocab))
        self._byte_ids = np.array(
            [vocab[character] for character in _BYTE_TO_CHAR], np.int32
        )
        self._last_byte_ids = np.array(
            [vocab[character + word_suffix] for character in _BYTE_TO_CHAR], np.int32
        )

        # A sentinel id terminates each word. It appears in no pair, so merges never cross word boundaries.
        self._separator = max([*vocab.values(), *self._special_ids.values()]) + 1
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        merges = np.array(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs],
            np.int64,
        )
        left, right, self._merged_ids = merges.reshape(-1, 3).T

        # Merging all occurrences of a pair in one iteration is only correct if it never creates a lower-ranked pair.
        ranks = np.arange(len(pairs))
        creation_ranks = np.full(self._separator, -1)
        creation_ranks[self._merged_ids] = ranks
        if (np.maximum(creation_ranks[left], creation_ranks[right]) >= ranks).any():
            raise ConfigurationError("a merge uses a token that a later merge makes")
        keys = left << 32 | right
        self._pair_keys = np.append(np.sort(keys), np.iinfo(np.int64).max)
        self._pair_ranks = np.append(np.argsort(keys), _NO_MERGE).astype(np.int32)

    def _read_decoding(self, config: dict) -> None:
        """Build the id-to-bytes lookup table. Without a decoder, raw token strings are joined with spaces."""
        decoder = config["decoder"]
        if decoder and decoder["type"] != "ByteLevel":
            raise ConfigurationError(
                "only the byte-level decoder, or none, is supported"
            )
        tokens: list[bytes | None] = [None] * (self._separator + 1)
        for token, token_id in config["model"]["vocab"].items():
            tokens[token_id] = (
                bytes(map(_CHAR_TO_BYTE.get, token)) if decoder else token.encode()
            )
        for token, token_id in self._special_ids.items():
            tokens[token_id] = token.encode()
        self._tokens, self._between_tokens = pa.array(tokens, pa.binary()), (
            b"" if decoder else b" "
        )

    def _split_words(self, text: str, has_recent_characters: bool) -> list[str]:
        """Split a text into words and special tokens. Special tokens are matched first, before normalization."""
        words = []
        segments = (
            self._special.split(text)
            if any(token in text for token in self._special_ids)
            else [text]
        )
        for index, segment in enumerate(segments):
            if index % 2:
                words.append(segment)
            elif has_recent_characters:
                normalizer, pre_tokenizer = self._library_steps
                splits = pre_tokenizer.pre_tokenize_str(
                    normalizer.normalize_str(segment) if normalizer else segment
                )
                words += [
                    bytes(map(_CHAR_TO_BYTE.get, word)).decode() for word, _ in splits
                ]
            else:
                words += self._word.findall(self._normalize(segment))
        return words

    def _normalize(self, text: str) -> str:
        for step in self._normalizers:
            if step["type"] == "Lowercase":
                # Lowercase each character independently, bypassing Python's word-final sigma rule.
                text = text.replace("Σ", "σ").lower()
            elif step["type"] == "Replace":
                pattern = step["pattern"].get("Regex") or regex.escape(
                    step["pattern"]["String"]
                )
                text = regex.sub(pattern, step["content"].replace("\\", r"\\"), text)
            else:
                text = unicodedata.normalize(step["type"], text)
        return text

    def _rank_pairs(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Look up the merge rank of the pair of ``symbols`` starting at each of ``positions``."""
        keys = symbols[positions].astype(np.int64) << 32 | symbols[positions + 1]
        indices = np.searchsorted(self._pair_keys, keys)
        return np.where(
            self._pair_keys[indices] == keys, self._pair_ranks[indices], _NO_MERGE
        )

    def _lowest_nearby(self, ranks: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs whose rank is a local minimum, which merge regardless of more distant pairs.

        Only a lower-ranked merge can consume one of a pair's symbols first, and it would have to originate from a
        lower-ranked pair currently within the maximum token length. Overlapping pairs also depend on their run's start.
        """
        block_min = np.minimum.reduceat(
            ranks, np.arange(0, len(ranks), self._longest_token)
        )
        padded = np.pad(block_min, 1, "edge")
        window_min = np.minimum(block_min, np.minimum(padded[:-2], padded[2:]))
        is_local_min = (
            ranks == np.repeat(window_min, self._longest_token)[: len(ranks)]
        ) & (ranks != _NO_MERGE)
        run_starts = np.flatnonzero(np.diff(ranks, prepend=-1))
        return is_local_min & np.repeat(
            is_local_min[run_starts], np.diff(run_starts, append=len(ranks))
        )

    def merge_words(self, words: pa.Array) -> pa.Array:
        """Apply BPE merges and return the list of token ids for each word. Words must be non-empty."""
        data, offsets = flatten_to_bytes(words)
        symbols = self._byte_ids[data]
        symbols[offsets[1:] - 1] = self._last_byte_ids[data[offsets[1:] - 1]]
        symbols = np.insert(symbols, offsets[1:], self._separator)
        ranks = np.full(len(symbols), _NO_MERGE, np.int32)
        stale_positions = np.flatnonzero(
            (symbols[:-1] != self._separator) & (symbols[1:] != self._separator)
        )

        word_indices = np.arange(len(words))
        done_indices = [word_indices[:0]]
        done_lengths = [[0]]
        done_symbols = [symbols[:0]]
        while len(symbols):
            ranks[stale_positions] = self._rank_pairs(symbols, stale_positions)
            is_separator = symbols == self._separator
            ends = np.flatnonzero(is_separator) + 1
            lengths = np.diff(ends, prepend=0)
            min_ranks = np.minimum.reduceat(ranks, ends - lengths)
            repeated_min_ranks = np.repeat(min_ranks, lengths)

            is_done = min_ranks == _NO_MERGE
            keep_mask = repeated_min_ranks != _NO_MERGE
            done_indices.append(word_indices[is_done])
            done_lengths.append(lengths[is_done] - 1)
            done_symbols.append(symbols[~keep_mask & ~is_separator])

            merge_mask = keep_mask & (ranks == repeated_min_ranks)
            if lengths.max() > _LONG_WORD_THRESHOLD:
                merge_mask |= self._lowest_nearby(ranks)

            # Pairs overlap in a run of identical symbols, so merge every other pair, starting from the left.
            positions = np.flatnonzero(merge_mask)
            run_starts = np.maximum.accumulate(
                np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
            )
            positions = positions[(positions - run_starts) & 1 == 0]
            symbols[positions] = self._merged_ids[ranks[positions]]
            ranks[positions], keep_mask[positions + 1] = -1, False

            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            word_indices = word_indices[~is_done]
            merged_positions = np.flatnonzero(ranks < 0)
            stale_positions = np.concatenate([merged_positions - 1, merged_positions])

        id_offsets = np.cumsum(np.concatenate(done_lengths), dtype=np.int32)
        ids = pa.ListArray.from_arrays(id_offsets, np.concatenate(done_symbols))
        return ids.take(np.argsort(np.concatenate(done_indices)))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token ids, packed as little-endian unsigned 32-bit integers."""
        texts = texts.fill_null("")
        flagged_texts = zip(
            texts.to_pylist(), pc.match_substring_regex(texts, self._recent).to_pylist()
        )
        text_words = [
            pa.array(self._split_words(text, has_recent), pa.string())
            for text, has_recent in flagged_texts
        ]

        # Prepend the special tokens so that they occupy the first dictionary entries.
        n_special = len(self._special_ids)
        words = pa.concat_arrays(
            [pa.array(list(self._special_ids), pa.string()), *text_words]
        ).dictionary_encode()
        special_ids = pa.array(
            [[token_id] for token_id in self._special_ids.values()],
            pa.list_(pa.int32()),
        )
        ids_by_word = pa.concat_arrays(
            [special_ids, self.merge_words(words.dictionary[n_special:])]
        )
        ids = ids_by_word.take(words.indices[n_special:])

        byte_offsets = 4 * ids.offsets.to_numpy()[np.cumsum([0, *map(len, text_words)])]
        packed = ids.values.to_numpy().astype("<u4")
        return pa.Array.from_buffers(
            pa.binary(),
            len(texts),
            [None, pa.py_buffer(byte_offsets), pa.py_buffer(packed)],
        )

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each row of packed token ids to text."""
        data, byte_offsets = flatten_to_bytes(packed_ids)
        tokens = self._tokens.take(np.minimum(data.view("<u4"), self._separator))
        offsets = byte_offsets // 4
        if tokens.null_count:
            offsets -= np.searchsorted(
                np.flatnonzero(tokens.is_null().to_numpy(zero_copy_only=False)), offsets
            )
            tokens = tokens.drop_null()
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets.astype(np.int32), tokens),
            self._between_tokens,
        )
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in joined.to_pylist()],
                pa.string(),
            )


def encode(
    documents_df: DataFrame, vocabulary: Vocabulary, decode_again: bool = False
) -> DataFrame:
    """Tokenize ``text`` without truncation, adding ``ids``, ``n_tokens`` and, if ``decode_again`` is set, ``decoded``.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers, the layout that training loaders memory-map.
    Special tokens in the text are encoded, but none are added. Null text is treated as empty. Duplicate rows are kept,
    and empty input gives empty output. Existing columns with the output names are replaced; all others are preserved.

    Words of any length are encoded exactly, but need one iteration per distinct merge. For example, a single word of
    600,000 random letters takes about 16 seconds.
    """
    fields = ["ids", "decoded"] if decode_again else ["ids"]

    @arrow_udf("ids binary, decoded string" if decode_again else "ids binary")
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slice_by_size(batches, _SLICE_BYTES):
            ids = vocabulary.encode(texts)
            yield pa.StructArray.from_arrays(
                [ids, vocabulary.decode(ids)] if decode_again else [ids], fields
            )

    # Mark the UDF nondeterministic so that a downstream filter does not make Catalyst evaluate it twice per row.
    encoded_df = documents_df.withColumn(
        "ids", tokenize.asNondeterministic()(make_valid_utf8("text"))
    )
    flattened_df = encoded_df.withColumns({name: col("ids")[name] for name in fields})
    return flattened_df.withColumn("n_tokens", (length("ids") / 4).cast("bigint"))


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode the packed ``ids`` into a ``decoded`` text column, replacing any existing column of that name.

    Null ids are treated as empty, out-of-vocabulary ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """

    @arrow_udf("string")
    def detokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for packed_ids in slice_by_size(batches, _SLICE_BYTES):
            yield vocabulary.decode(packed_ids)

    return encoded_df.withColumn("decoded", detokenize("ids"))


def tokenize_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning its token count and the checksums of its ids and decoded text.

    ``tokenizer_dir`` must contain ``word_bpe_49k.json``, and defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    vocabulary = Vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    documents_df = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    return encode(documents_df, vocabulary, decode_again=True).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
