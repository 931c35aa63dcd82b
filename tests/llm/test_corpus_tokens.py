"""Token tables, encoders and length sums against whole-text encoding."""

from __future__ import annotations

import glob
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tessera.llm import encoding, token_lengths, token_table

# made-up texts: white space of all kinds, special tokens, odd letters, no text at all
TEXTS = ["The thing, it's DON'T.", None, "", " \t\n", "a\x0bb\x0cc\x85d\xa0e", "<|endoftext|> x <|startoftext|>y",
         "<|ENDOFTEXT|> <|EndOfText|> a<|StartOfText|>b <|endoftext|>", "J\u030c H\u0331 T\u0308 W\u030a Y\u030aX j\u030c THE the",
         "İSTANBUL Σας ΣΑΣ ſ K é ́x", "日本語 テスト 12345 ١٢٣", "word " * 30_000, "The thing, it's DON'T."]


def whole(definition: str, text: str | None) -> list[int]:
    return Tokenizer.from_str(definition).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_agrees_with_whole_texts(name):
    definition = encoding.tokenizer_definition(name)
    encoder = encoding.TextEncoder(definition)
    for _ in range(2):  # words are new at first and known afterwards
        starts, ids = encoder.encode(pa.array(TEXTS))
        assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == [whole(definition, t) for t in TEXTS]


def test_token_table_round_trip(spark, tmp_path):
    definition = encoding.tokenizer_definition("word_bpe_49k.json")
    rows = [(i * 7 % 10, t, "row") for i, t in enumerate(TEXTS)] + [(3, "a tie", "row"), (None, "no id", "row")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string")
    path = str(tmp_path / "tokens")
    token_table.write_token_table(docs, path, definition)
    table = token_table.read_token_table(spark, path)
    got = sorted(table.select("start", "doc_id", "n_tokens", "token_ids").collect())
    expected = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    assert [(r.doc_id, list(r.token_ids)) for r in got] == [(i, whole(definition, t) + [2]) for i, t, _ in expected]
    assert [r.start for r in got] == np.cumsum([0] + [r.n_tokens for r in got[:-1]]).tolist()
    sums = {(r.start, r.ids_crc32) for r in token_table.with_checksums(table).collect()}
    assert sums == {(r.start, zlib.crc32(np.array(r.token_ids, "<u4").tobytes())) for r in got}
    column = pq.ParquetFile(glob.glob(f"{path}/*.parquet")[0]).metadata.row_group(0)
    ids = next(column.column(i) for i in range(column.num_columns) if "token_ids" in column.column(i).path_in_schema)
    assert "RLE_DICTIONARY" in ids.encodings and ids.has_offset_index


def test_empty_table_and_clashing_names(spark, tmp_path):
    definition = encoding.tokenizer_definition("word_bpe_49k.json")
    docs = spark.createDataFrame([], "doc_id long, text string, n_tokens long")
    token_table.write_token_table(docs, str(tmp_path / "none"), definition)
    assert token_table.read_token_table(spark, str(tmp_path / "none")).count() == 0
    with pytest.raises(ValueError, match="n_tokens"):
        token_table.write_token_table(docs, str(tmp_path / "clash"), definition, keep=["doc_id", "n_tokens"])
    assert not os.path.exists(tmp_path / "clash")
    sums = token_lengths.with_suffix_sums(token_lengths.length_histogram(docs, definition))
    assert sums.count() == 0 and token_lengths.at_limits(sums, [5]).first()["truncated_tokens"] == 0


def test_length_sums_answer_every_limit(spark):
    definition = encoding.tokenizer_definition("word_bpe_49k.json")
    docs = spark.createDataFrame([(t, 1) for t in TEXTS], "text string, documents int")
    lengths = np.array([len(whole(definition, t)) for t in TEXTS])
    sums = token_lengths.with_suffix_sums(token_lengths.length_histogram(docs, definition)).cache()
    for r in sums.collect():
        assert r.documents == (lengths == r.n_tokens).sum() and r.documents_from == (lengths >= r.n_tokens).sum()
        assert r.tokens_from == lengths[lengths >= r.n_tokens].sum()
        assert r.truncated_tokens == np.minimum(lengths, r.n_tokens).sum()
        assert r.share_fitting == pytest.approx((lengths <= r.n_tokens).mean())
    for share in (0.0, 0.3, 0.5, 1.0):
        assert token_lengths.quantile(sums, share).first()[0] == min(n for n in lengths if (lengths <= n).mean() >= share)
    limits = [0, 1, 5, 17, 10 ** 6]
    for r in token_lengths.at_limits(sums, limits).collect():
        assert r.longer_documents == (lengths > r.context_limit).sum()
        assert r.truncated_tokens == np.minimum(lengths, r.context_limit).sum()


def test_letters_of_all_scripts_next_to_punctuation_encode_as_in_whole_texts():
    definition = encoding.tokenizer_definition("word_bpe_49k.json")
    draw = random.Random(3)  # made-up words
    letters = [c for c in map(chr, range(0x80, 0x1F000)) if c.isalpha()]
    signs = [chr(c) for c in range(0x21, 0x7F)]
    texts = [" ".join("".join(draw.choices(letters + signs * 100, k=draw.randint(1, 6))) for _ in range(40))
             for _ in range(400)]
    texts += ["İ. aİ' K's 'S'S 한.", "É!! l'été, naïve."]
    whole = Tokenizer.from_str(definition)
    encoder = encoding.TextEncoder(definition)
    for start in range(0, len(texts), 5):
        part = texts[start:start + 5]
        starts, ids = encoder.encode(pa.array(part))
        for i, text in enumerate(part):
            assert ids[starts[i]:starts[i + 1]].tolist() == whole.encode(text, add_special_tokens=False).ids
