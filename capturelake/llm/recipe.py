"""Corpus build settings shared by the predefined queries and the pipeline."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import crc32

from capturelake.llm.mixing import MixConfig, rotating_weights
from capturelake.llm.packing import pack_pieces
from capturelake.llm.tokenizing import tokenize_into_pieces
from capturelake.llm.vocabularies import resolve_tokenizer_path

KEPT_COPY, MAX_PASSES = "largest", 2
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 3
TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0


def source_mix() -> MixConfig:
    """Return the mix config: 1.5x the corpus size, source weights cycling 3, 1, 2, at most two passes per source."""
    return MixConfig(rotating_weights([3, 1, 2]), budget=1.5, max_passes=MAX_PASSES)


def build_packing_manifest(documents: DataFrame, copies: int = 1) -> DataFrame:
    """Return the packed position of each document piece, with its token ids replaced by their CRC-32 checksum."""
    pieces_df = tokenize_into_pieces(
        documents, resolve_tokenizer_path(TOKENIZER), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    checksummed_df = pieces_df.withColumn("ids_crc32", crc32("token_ids")).drop(
        "token_ids"
    )
    return pack_pieces(checksummed_df, SEQUENCE_TOKENS, copies=copies)
