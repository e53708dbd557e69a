"""SentencePiece encoding and decoding. Encoding uses a lookup table of the corpus's distinct words."""

from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.batches import slice_by_bytes
from tallyworks.llm.distinct_words import map_distinct_words
from tallyworks.llm.piece_model import PieceModel


def encode_pieces(
    docs: DataFrame,
    model_path: str | Path,
    *,
    round_trip: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text"
) -> DataFrame:
    """Return the document id and token ``ids`` for each row, matching SentencePiece output without BOS or EOS.

    No piece crosses a whitespace marker, so each distinct word in the corpus is encoded once and its ids
    are joined back by position. Null and empty texts have no ids, and texts are never truncated.
    Null and duplicate document ids are passed through unchanged, and other columns are dropped.

    If ``round_trip`` is set, a ``decoded`` column is added. This is equivalent to `decode_pieces` but avoids
    a second Python worker per task.
    """
    model = docs.sparkSession.sparkContext.broadcast(PieceModel(model_path))

    def encode_words(words: pa.StringArray) -> pa.ListArray:
        encode = model.value.word_processor.encode
        encoded_chunks = (
            encode(words[chunk].to_pylist(), num_threads=1)
            for chunk in slice_by_bytes(words)
        )
        return pa.concat_arrays(
            [pa.array(ids, pa.list_(pa.int32())) for ids in encoded_chunks]
        )

    return map_distinct_words(
        docs,
        lambda texts: model.value.marked_words(texts),
        encode_words,
        finish=lambda ids: (
            {"ids": ids, "decoded": _decode_id_lists(ids, model.value)}
            if round_trip
            else {"ids": ids}
        ),
        columns="ids array<int>, decoded string" if round_trip else "ids array<int>",
        id_col=id_col,
        text_col=text_col,
    )


def decode_pieces(
    df: DataFrame,
    model_path: str | Path,
    *,
    ids_col: str = "ids",
    output_col: str = "decoded"
) -> DataFrame:
    """Add a column with the text that SentencePiece decodes from each row's full list of token ids.

    Null and empty lists decode to an empty string, and null ids are skipped. An existing ``output_col`` is overwritten.
    """
    model = df.sparkSession.sparkContext.broadcast(PieceModel(model_path))

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return _decode_id_lists(id_lists, model.value)

    return df.withColumn(
        output_col, decode(F.coalesce(F.array_compact(ids_col), F.array()))
    )


def _decode_id_lists(id_lists: pa.ListArray, model: PieceModel) -> pa.StringArray:
    texts = (
        model.processor.decode(ids.values.to_numpy().tolist()) if len(ids) else ""
        for ids in id_lists
    )
    return pa.array(texts, pa.string())
