"""A broadcastable SentencePiece model, with pre-tokenization at whitespace markers."""

import os
from functools import cached_property
from pathlib import Path

import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from tallyworks.llm.words import TokenizedTexts, utf8_bytes

MARKER = "\u2581"

# Appended to a serialized model, this protobuf message overrides three fields of its normalizer_spec:
# an empty precompiled_charsmap, add_dummy_prefix = false and remove_extra_whitespaces = false.
_NO_NORMALIZATION = bytes([0x1A, 6, 0x12, 0, 0x18, 0, 0x20, 0])


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of ``filename`` in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"pass the folder that holds {filename}, or set TOKENIZER_DIR")
    return Path(tokenizer_dir, filename)


class PieceModel:
    """A SentencePiece model held in memory, so executors do not need access to the model file.

    Raises ValueError if any piece has a marker after a non-marker character, since it could span two words.
    """

    def __init__(self, path: str | Path):
        self._serialized = Path(path).read_bytes()
        if cross_word_pieces := [
            piece for piece in self.scores() if MARKER in piece.lstrip(MARKER)
        ]:
            raise ValueError(
                f"the piece {cross_word_pieces[0]!r} crosses a whitespace marker"
            )

    def __getstate__(self) -> dict:
        return {"_serialized": self._serialized}

    @cached_property
    def processor(self) -> SentencePieceProcessor:
        """The processor for the unmodified model."""
        return SentencePieceProcessor(model_proto=self._serialized)

    @cached_property
    def word_processor(self) -> SentencePieceProcessor:
        """A processor with normalization disabled, for the already normalized output of `marked_words`."""
        return SentencePieceProcessor(model_proto=self._serialized + _NO_NORMALIZATION)

    def scores(self) -> dict[str, float]:
        """Return each piece's score in id order, excluding control, unknown, byte and unused pieces."""
        model = self.processor
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        regular_ids = (
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        )
        return {
            model.id_to_piece(piece_id): model.get_score(piece_id)
            for piece_id in regular_ids
        }

    def marked_words(self, texts: pa.Array) -> TokenizedTexts:
        """Normalize the texts, replace markers with spaces and split before each run of spaces."""
        marker = MARKER.encode()
        normalized = [
            self.processor.normalize(text).encode().replace(marker, b" ")
            for text in texts.to_pylist()
        ]
        data, offsets = utf8_bytes(pa.array(normalized, pa.binary()))
        is_word_start = data == ord(" ")
        is_word_start[1:] &= data[:-1] != ord(" ")
        return TokenizedTexts.cut(data, offsets, is_word_start)
