import random
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, values
from tillhouse.llm import byte_bpe
from tillhouse.llm.byte_bpe import ByteBpe
from tillhouse.llm.chunking import split_into_chunks
from tillhouse.llm.tokens import decode_documents, encode_documents
from tillhouse.llm.word_cache import WordCache

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\xa0",
    "\x1c",
    "'s",
    "'ll",
    "'",
    "the",
    "ing",
    "A",
    "123",
    "...",
]
FRAGMENTS += ["é", "漢", "😀", "<|endoftext|>", "<|", "aaaaaaa"]


@pytest.fixture(scope="module")
def library(tokenizer_file):
    return Tokenizer.from_file(str(tokenizer_file))


@pytest.fixture(scope="module")
def bpe(tokenizer_file):
    return ByteBpe(tokenizer_file.read_text(encoding="utf-8"))


def test_boundary_repair_matches_reference_for_arbitrary_splits(library, bpe):
    def encode(segment):
        return np.array(library.encode(segment).ids, bpe.id_type).tobytes()

    rng, repair_count = random.Random(1), 0
    for _ in range(3_000):
        text = "".join(rng.choices(FRAGMENTS, k=rng.randint(8, 30)))
        split_points = sorted(
            rng.sample(range(1, len(text)), rng.randint(1, len(text) // 2))
        )
        chunks = [
            text[start:stop] for start, stop in pairwise([0, *split_points, len(text)])
        ]
        concatenated = b"".join(bpe.encode_all(pa.array(chunks)).to_pylist())
        repaired = bpe.mend(
            text, concatenated, accumulate(map(len, chunks[:-1])), encode
        )
        assert (
            np.frombuffer(repaired, bpe.id_type).tolist() == library.encode(text).ids
        ), chunks
        repair_count += repaired != concatenated
    assert repair_count > 2_000


@pytest.mark.parametrize("most_fragments", [0, 3, 200])
def test_batch_boundary_repair_matches_reference(library, bpe, most_fragments):
    rng = random.Random(6)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(0, most_fragments)))
        for _ in range(300)
    ]
    chunks, bounds = split_into_chunks(pa.array(texts), 16)
    repaired = bpe.mend_all(pa.array(texts), chunks, bpe.encode_all(chunks), bounds)
    assert [np.frombuffer(ids, bpe.id_type).tolist() for ids in repaired] == [
        library.encode(text).ids for text in texts
    ]


def test_word_cache_requires_exact_match_and_skips_oversized_entries():
    cache = WordCache(1_024)
    cache.put(
        pa.array(["a", "é" * 11, "b" * 24, "c", ""]),
        pa.array([b"\0\1\0", b"x" * 23, b"y", b"z" * 24, b"e"]),
    )
    lookup_keys = pa.array(["a\0", "b" * 24, "é" * 11, "c", "", "a"])
    assert cache.get(lookup_keys).to_pylist() == [
        None,
        None,
        b"x" * 23,
        None,
        None,
        b"\0\1\0",
    ]


def test_pretokenization_matches_reference_on_unicode_whitespace(library, bpe):
    text = "".join(f"a{c}{c} b {c}\n\n.{c}" for c in map(chr, [*range(0x3100), 0xFEFF]))
    assert (
        np.frombuffer(bpe.encode(text), bpe.id_type).tolist()
        == library.encode(text).ids
    )


def test_batched_texts_are_encoded_independently_with_bounded_cache(
    library, tokenizer_file, monkeypatch
):
    monkeypatch.setattr(byte_bpe, "_REMEMBERED_WORDS", 50)
    bpe = ByteBpe(tokenizer_file.read_text(encoding="utf-8"))
    rng = random.Random(5)
    fragments = [*FRAGMENTS, ",", "!", "\u2003", "\u3000", "\x85", " " + "b" * 70]
    for _ in range(30):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(100)
        ]
        actual = [
            np.frombuffer(ids, bpe.id_type).tolist()
            for ids in bpe.encode_all(pa.array(texts)).to_pylist()
        ]
        assert actual == [library.encode(text).ids for text in texts]
    assert len(bpe._cache) == 50


def test_special_token_with_punctuation_is_not_split(tokenizer_file):
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    tokenizer.add_special_tokens(["<end.of,turn>"])
    bpe = ByteBpe(tokenizer.to_str())
    text = "Well, yes.<end.of,turn> No!"
    assert (
        np.frombuffer(bpe.encode(text), bpe.id_type).tolist()
        == tokenizer.encode(text).ids
    )


def test_chunk_boundaries_are_content_defined():
    passage = generate_text(random.Random(2), 2_000, "bé kü 漢 mo nu ra")
    texts = [passage, "", f"a different start {passage} and end"]
    chunks, bounds = split_into_chunks(pa.array(texts), 128)
    original, empty, shifted = (
        chunks[start:stop].to_pylist() for start, stop in pairwise(bounds)
    )
    assert list(map("".join, (original, empty, shifted))) == texts
    assert len(original) > 50 and len(set(original) - set(shifted)) <= 3


@pytest.mark.parametrize("packed, budget", [(False, 1 << 20), (True, 2_000)])
def test_token_ids_match_reference_and_round_trip(
    spark, library, tokenizer_file, packed, budget
):
    rng = random.Random(3)
    passage = generate_text(rng, 400)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[f"{generate_text(rng, n)}{passage} {n}" for n in range(20)],
        generate_text(rng, 200_000),
        "z" * 50_000,
    ]
    texts += ["".join(rng.choices(FRAGMENTS, k=500)) for _ in range(20)]
    input_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts]),
        "token_ids",
        "chunk",
        "digest",
    )
    encoded_df = encode_documents(
        input_df,
        tokenizer_file,
        packed,
        round_trip=True,
        chunk_bytes=64,
        max_shared_bytes=budget,
    )
    rows = decode_documents(
        encoded_df.withColumnRenamed("decoded", "at_once"), tokenizer_file
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = np.frombuffer(row.token_ids, "<u4").tolist() if packed else row.token_ids
        assert ids == library.encode(row.text or "").ids and row.n_tokens == len(ids)
        assert row.decoded == row.at_once == (row.text or "")
    reuse_ratios = [
        row.n_reused / row.n_chunks for row in rows if passage in (row.text or "")
    ]
    assert (
        min(reuse_ratios) > 0.7
        if budget > len(passage) * 10
        else 0 < max(reuse_ratios) < 0.5
    )


def test_decoding_edge_case_ids_matches_reference(spark, library, tokenizer_file):
    shuffled = random.Random(4).sample(range(50_257), 50_257)
    id_lists = [[], [50_256, 13], library.encode("😀").ids[:1], [99_999, 13], shuffled]
    df = make_df(
        spark,
        "n int, token_ids array<int>",
        enumerate([*id_lists, None, [None, -1, 13]]),
    )
    expected = [*library.decode_batch(id_lists, skip_special_tokens=False), "", "."]
    assert values(decode_documents(df, tokenizer_file), "n", "decoded") == list(
        enumerate(expected)
    )


def test_handles_empty_input_and_rejects_unsupported_tokenizer(spark, tokenizer_file):
    assert encode_documents(documents(spark, []), tokenizer_file).collect() == []
    with pytest.raises(ValueError, match="byte-level"):
        encode_documents(
            documents(spark, []), tokenizer_file.with_name("word_bpe_49k.json")
        )
